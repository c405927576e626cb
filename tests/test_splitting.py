"""Records of landed files that many tasks read, against splitting the whole text at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from harmonia.sources.splitting import split_csv_files


def records_of(text: str) -> list[str]:
    """Cut at line breaks with an even number of quotes before them."""
    found, begin, quotes = [], 0, 0
    for at, sign in enumerate(text):
        quotes += sign == '"'
        if sign == "\n" and quotes % 2 == 0:
            found.append(text[begin:at].removesuffix("\r"))
            begin = at + 1
    return [r for r in [*found, text[begin:]] if r]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_records_of_many_blocks(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    texts = {"empty": "", "one": "a", "open": 'x\n"never closed\n\nb\n', "blank": "\n\r\n\na,b\r\n\r\n", "long": '"' + "ä\n" * 400 + '",1\nlast'}
    for k in range(4):
        texts[f"file{k}"] = "".join(rng.choices(["a,b", '"', '""', "\n", "\r\n", "é€", " ", '"x\ny"\n'], [6, 1, 1, 3, 1, 1, 1, 2], k=1500))
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    sizes = {"spark.sql.files.maxPartitionBytes": str(block_bytes), "spark.sql.files.openCostInBytes": "0"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        found = split_csv_files(spark, [f"{tmp_path}/{name}.csv" for name in texts], F.regexp_extract("location", r"(\w+)\.csv$", 1)).collect()
    finally:
        for key in sizes:
            spark.conf.unset(key)
    want = {(name, k, record) for name, text in texts.items() for k, record in enumerate(records_of(text))}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
