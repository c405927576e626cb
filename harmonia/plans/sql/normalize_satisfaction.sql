-- Satisfaction phrases and whole-number scores to five levels plus three other labels.
SELECT response_no, year,
  CASE WHEN job_satisfaction IS NULL OR job_satisfaction = 'NA' THEN 'Not specified'
       WHEN job_satisfaction IN ('9', '10', 'I love my job', 'Love my job', 'So happy it hurts', 'Extremely satisfied') THEN 'Very satisfied'
       WHEN job_satisfaction IN ('7', '8', 'I enjoy going to work', 'I''m somewhat satisfied with my job', 'Slightly satisfied', 'Moderately satisfied', 'Very satisfied') THEN 'Satisfied'
       WHEN job_satisfaction IN ('5', '6', 'I''m neither satisfied nor dissatisfied', 'I''m neither satisfied nor dissatisfied with my job', 'Neither satisfied nor dissatisfied', 'It''s a paycheck', 'Its a paycheck', 'It pays the bills') THEN 'Neutral'
       WHEN job_satisfaction IN ('3', '4', 'I''m somewhat dissatisfied with my job', 'I''m not happy in my job', 'Slightly dissatisfied', 'Moderately dissatisfied') THEN 'Dissatisfied'
       WHEN job_satisfaction IN ('0', '1', '2', 'Hate my job', 'I hate my job', 'FML', 'Extremely dissatisfied', 'Very dissatisfied') THEN 'Very dissatisfied'
       WHEN job_satisfaction IN ('I don''t have a job', 'I wish I had a job!') THEN 'No job'
       ELSE 'Other' END AS job_satisfaction
FROM year_responses
