-- Ordered case-sensitive substring rules on the occupation answer.
SELECT response_no, year,
  CASE WHEN contains(occupation, 'Developer, back-end') OR contains(occupation, 'Back-end') THEN 'Backend Development'
       WHEN contains(occupation, 'Developer, front-end') OR contains(occupation, 'Front-end') THEN 'Frontend Development'
       WHEN contains(occupation, 'Developer, full-stack') OR contains(occupation, 'Web') OR contains(occupation, 'Developer experience') OR contains(occupation, 'Full-stack') THEN 'Full Stack Development'
       WHEN contains(occupation, 'Developer, mobile') THEN 'Mobile Development'
       WHEN contains(occupation, 'Developer, embedded') THEN 'Embedded Development'
       WHEN contains(occupation, 'Developer, desktop') OR contains(occupation, 'enterprise applications') THEN 'Desktop/Enterprise Development'
       WHEN contains(occupation, 'Developer, game') OR contains(occupation, 'graphics') THEN 'Game/Graphics Development'
       WHEN contains(occupation, 'Developer, QA') OR contains(occupation, 'test') THEN 'QA/Testing'
       WHEN contains(occupation, 'Data scientist') OR contains(occupation, 'machine learning') OR contains(occupation, 'Machine learning') OR contains(occupation, 'AI') THEN 'Data Science/ML/AI'
       WHEN contains(occupation, 'Engineer, data') THEN 'Data Engineering'
       WHEN contains(occupation, 'business analyst') THEN 'Data/Business Analysis'
       WHEN contains(occupation, 'Database administrator') THEN 'Database Administration'
       WHEN contains(occupation, 'DevOps') THEN 'DevOps'
       WHEN contains(occupation, 'Engineer, site reliability') THEN 'Site Reliability Engineering'
       WHEN contains(occupation, 'System administrator') THEN 'System Administration'
       WHEN contains(occupation, 'Engineering manager') THEN 'Engineering Management'
       WHEN contains(occupation, 'Product manager') THEN 'Product Management'
       WHEN contains(occupation, 'Senior executive') OR contains(occupation, 'VP') THEN 'Executive Leadership'
       WHEN contains(occupation, 'Designer') THEN 'Design'
       WHEN contains(occupation, 'Educator') THEN 'Education'
       WHEN contains(occupation, 'Academic researcher') OR contains(occupation, 'Scientist') THEN 'Research/Science'
       WHEN contains(occupation, 'Student') THEN 'Student'
       WHEN contains(occupation, 'Marketing or sales') THEN 'Marketing/Sales'
       WHEN contains(occupation, 'NA') THEN 'Self-employed'
       WHEN occupation IS NULL THEN 'Prefered not to disclose'
       ELSE 'Other' END AS occupation
FROM year_responses
