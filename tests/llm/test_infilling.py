"""Fill-in-the-middle examples against a plain version, on made-up texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from flowmart.llm import infilling

#: Made-up texts: none, empty, without and with a last line break, markers, other scripts, a long one.
TEXTS = [None, "", "one line", "a\nb\nc", "a\nb\n", "\n\n\n", "x <P> y\nz", "текст\n日本語\n🙂\n", "word " * 50 + "\n", "l\n" * 20_000,
         "<\nS>\n<S\n>M>", "\r\n \r\n"]


def expected(key: int | None, text: str, rate: int) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_examples_equal_a_plain_version_and_can_be_undone(spark, monkeypatch, rate):
    monkeypatch.setattr(infilling, "SLICE_BYTES", 60)
    rows = [(key, text, "k") for key, text in enumerate(TEXTS * 5)] + [(None, "a\nb", None), (3, "a\nb\nc", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infilling.fill_in_middle(docs, rate=rate).withColumn("back", infilling.restored()).collect()
    assert len(found) == len(rows)
    given = {(key, text or "") for key, text, _ in rows}
    assert {(r.id, r.back) for r in found} == given
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, r.back, rate)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(none).withColumn("back", F.lit(1)).count() == 0
