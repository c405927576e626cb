"""Exact medians, the pay of language users and predicted pay bands against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from harmonia.functions.languages import LANGUAGES, USED_PREFIX
from harmonia.operators import marts
from harmonia.operators.medians import exact_medians
from harmonia.operators.pay import predict_pay_bands
from harmonia.plans import analysis, exports_jobs
from tests.conftest import data_dir


def test_medians_of_odd_and_even_groups(spark):
    rng = random.Random(3)
    rows = [("one", 7, 1), ("low", -(2**63), 1), ("low", 2**62, 1), ("zero", 0, 1000)]
    rows += [(f"g{k}", rng.choice([rng.randint(-5, 5), rng.randint(-(2**40), 2**40), 65536 * rng.randint(-3, 3)]), rng.randint(1, 4)) for k in range(30) for _ in range(k + 1)]
    values = defaultdict(list)
    for group, value, copies in rows:
        values[group] += [value] * copies
    found = exact_medians(spark.createDataFrame(rows, "name string, amount bigint, n bigint"), ["name"], "amount", "n").collect()
    assert {(r["name"], r["responses"], r["median"]) for r in found} == {(g, len(v), float(median(v))) for g, v in values.items()}


def test_top_paying_languages(spark):
    """Pay and flags are taken one edition at a time here, and joined by file and record."""
    tables = data_dir("sf0.001")
    records = exports_jobs.export_records(spark, tables).dropDuplicates(["file_path", "record_no"])
    paid = exports_jobs._values_with_pay(records).select("file_path", "record_no", exports_jobs.integer_part(F.col("amount")).alias("pay")).filter("pay is not null")
    pays = defaultdict(list)
    for year in exports_jobs.PAY_SOURCE:
        adapted = exports_jobs.adapt_export_year(records, year).join(paid, ["file_path", "record_no"])
        for row in marts.language_flags(adapted, "used", ["year", "pay"]).collect():
            for lang in LANGUAGES:
                if row[USED_PREFIX + lang.suffix] == 1:
                    pays[year, lang.label].append(row["pay"])
    medians = {key: float(median(v)) for key, v in pays.items()}
    want = {(*key, len(v), medians[key], 1 + sum(m > medians[key] for k, m in medians.items() if k[0] == key[0])) for key, v in pays.items()}
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/distinct-exports"
    records.write.mode("overwrite").parquet(f"{folder}/export_records.parquet")
    assert {tuple(r) for r in exports_jobs.top_paying_languages_job(spark, folder).collect()} == want


def test_predicted_bands_beat_the_bound_and_ignore_own_pay(spark):
    for size in ("odd", "sf0.01"):
        found = analysis.predict_pay_band_job(spark, data_dir(size)).toPandas()
        known = found.dropna(subset="known_band")
        most = known.groupby("year").known_band.agg(lambda x: x.value_counts().iloc[0]).sum() / len(known)
        assert (known.known_band == known.predicted_band).mean() >= most - 0.02 - len(known) ** -0.5
        assert found.predicted_band.notna().all() and set(found.predicted_band) <= set(known.known_band)

    rng = random.Random(2)
    bands = ["<10,000", "20,000 - 40,000", ">200,000", None, "NA"]
    rows = [(i, 2019 + i % 2, rng.choice(["Chile", "India", None]), "2-5", "x", rng.choices(bands, [5, 4, 3, 2, 1])[0]) for i in range(60)]
    schema = "response_no long, year int, country string, experience_years string, occupation string, annual_compensation_usd string"

    def predicted(table):
        return {r.response_no: r.predicted_band for r in predict_pay_bands(spark.createDataFrame(table, schema), weight=3).collect()}

    first = predicted(rows)
    for i in range(0, 60, 15):
        for band in (None, "100,000 - 120,000"):
            assert predicted([*rows[:i], (*rows[i][:5], band), *rows[i + 1 :]])[i] == first[i]
    assert predicted([(1, 2019, "Chile", None, None, "<10,000")]) == {1: None}
