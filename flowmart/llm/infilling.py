"""Fill-in-the-middle training examples.

A text is cut into units (its lines), and a seeded hash of its id picks two places between
them. The part between the places is moved to the end, behind markers, so that a model
learns to fill a gap from what stands on both sides. Prefix, middle and suffix are built
for a whole Arrow batch at once: units of all texts in one flat array, each with its text
and its position there, are filtered by part and joined again per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import read_table, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are transformed, and percent of those with the suffix first.
RATE, SUFFIX_FIRST = 100, 50
SEED = 7
#: Batches are worked on in slices of about this many bytes of text.
SLICE_BYTES = 16_000_000
PLAIN, PSM, SPM = "plain", "psm", "spm"


def draw(seed: int, id_col: str, number: int) -> Column:
    """The ``number``-th of a row's draws: 32 bits of the hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``SLICE_BYTES`` bytes in ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def line_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their line breaks, the text of each, and its position there."""
    lists = pc.split_pattern(texts, "\n")
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    counts = pc.list_value_length(lists).to_numpy()
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = ordinal == counts[parent] - 1
    units = pc.binary_join_element_wise(flat, pa.array(np.where(last, "", "\n"), pa.string()), "")
    some = ~last | (pc.binary_length(flat).to_numpy() > 0)  # nothing follows a final line break
    return units.filter(pa.array(some)), parent[some], ordinal[some]


def joined(units: pa.Array, parent: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text as one string."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parent[chosen], minlength=texts))])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, "")


def transformed(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, rows = batch["text"], batch.num_rows
    units, parent, ordinal = line_units(texts)
    n = np.bincount(parent, minlength=rows)
    first, second = (batch[c].to_numpy() % (n + 1) for c in ("draw1", "draw2"))
    low, high = np.minimum(first, second)[parent], np.maximum(first, second)[parent]
    prefix, middle, suffix = (joined(units, parent, chosen, rows) for chosen in (
        ordinal < low, (ordinal >= low) & (ordinal < high), ordinal >= high))
    plain = pc.or_(pc.equal(texts, ""), batch["plain"])
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    form = pc.if_else(plain, PLAIN, pc.if_else(batch["suffix_first"], SPM, PSM))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_pydict({
        "id": batch["id"], "n": pa.array(n, pa.int64()), "form": form,
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, pc.if_else(batch["suffix_first"], spm, psm))})


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of
    every row.

    ``form`` tells the order of the parts: ``psm``, ``spm``, or ``plain`` for an unchanged
    text. Plain are empty texts (null counts as empty), texts that hold a marker, and those
    outside ``rate``; their two lengths are null. Prefix or middle may be empty, as for a
    text of one line. Draws depend on seed and id only, so repeated rows give equal
    results; a null id draws like an empty one. Long texts are transformed whole. Other
    columns are ignored; an empty table gives an empty result."""
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"),
        draw(seed, id_col, 1).alias("draw1"), draw(seed, id_col, 2).alias("draw2"),
        (draw(seed, id_col, 3) % 100 >= rate).alias("plain"), (draw(seed, id_col, 4) % 100 < suffix_first).alias("suffix_first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(transformed, text_slices(batch, "text"))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    between = lambda start, end: F.split_part(F.split_part(F.col(output), F.lit(end), F.lit(1)), F.lit(start), F.lit(2))
    middle = F.split_part(F.col(output), F.lit(MIDDLE), F.lit(2))
    return (F.when(F.col(form) == PSM, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(F.col(form) == SPM, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(F.col(output)))


def infilling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with digests of each and of the text
    rebuilt from it."""
    return fill_in_middle(read_table(spark, source_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
