"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Runs of several lengths are hashed for a whole block of texts at once; a
character counts once for each length however many repeated runs cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.text_arrays import RangeHasher, mix, shingles, text_blocks, word_ranges
from blotter.sources.tables import read_table

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
MOST_IN_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines that were there before.
MOST_IN_LINES = 0.20
#: Symbols per word.
MOST_SYMBOLS = 0.10
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["line_share", *(f"run{n}_share" for n in MOST_IN_RUNS)]


def _twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which of them occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order][1:] == keys[order][:-1])[:len(keys)]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same
    twice[order] = same | np.append(same[1:], False)[:len(keys)]
    return twice, again


def _in_runs(words: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Words inside runs of ``size`` words that occur at least twice in their text."""
    runs = shingles(words, size)
    inside = np.zeros(len(words) + 1, np.int64)
    if len(runs):
        whole = np.flatnonzero(row[:len(runs)] == row[size - 1:])
        found = whole[_twice(mix(runs[whole] ^ mix(row[whole].astype(np.uint64))))[0]]
        np.add.at(inside, found, 1)
        np.add.at(inside, found + size, -1)
    return np.cumsum(inside[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and shares of repetition for each text of a block."""
    texts = len(offsets) - 1
    starts, ends, first = word_ranges(data, offsets)
    hasher = RangeHasher(data)
    words, row = hasher.ranges(starts, ends), np.repeat(np.arange(texts), np.diff(first))

    def upto(flags: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(flags, dtype=np.int64))

    letters = upto((data & 0xC0) != 0x80)  # code points: continuation bytes don't count
    chars = letters[ends] - letters[starts]
    symbols = upto(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    total = np.bincount(row, chars, texts)
    out = {"n_words": np.diff(first), "word_chars": total, "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
           "n_repeat_words": np.bincount(row, _in_runs(words, row, 3), texts)}
    # lines, by the line breaks and the ends of the texts
    edges = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    begin, end = edges[:-1], edges[1:] - (data[edges[1:] - 1] == 10) if len(data) else edges[:0]
    has = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[has], end[has]
    of = np.searchsorted(offsets, begin, side="right") - 1
    again = _twice(mix(hasher.ranges(begin, end) ^ mix(of.astype(np.uint64))))[1]
    out["n_dup_lines"] = np.bincount(of[again], minlength=texts)
    in_words = upto(np.zeros(0)) if not len(data) else np.append(0, np.cumsum(chars))
    line_chars = in_words[np.searchsorted(starts, end)] - in_words[np.searchsorted(starts, begin)]
    least = np.maximum(total, 1)
    out["line_share"] = np.bincount(of[again], line_chars[again], texts) / least
    for size in MOST_IN_RUNS:
        out[f"run{size}_share"] = np.bincount(row, chars * _in_runs(words, row, size), texts) / least
    return out


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id, text``).

    Words are runs without ASCII white space.  A text fails the base rules with
    under 50 words, or with more than half of its words in repeated three-word
    runs.  It is kept if it passes them and no share in :data:`MOST_IN_RUNS`,
    :data:`MOST_IN_LINES` or :data:`MOST_SYMBOLS` is exceeded.  NULL and empty
    texts have no words and fail.  Other columns are ignored, repeated rows judged
    alike, and an empty table gives an empty result.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = measure(data, offsets)
            n = found["n_words"]
            failed = (n < 50) | (100 * found["n_repeat_words"] > 50 * n)
            bad = failed | (found["n_symbols"] > MOST_SYMBOLS * n) | (found["line_share"] > MOST_IN_LINES)
            for size, most in MOST_IN_RUNS.items():
                bad |= found[f"run{size}_share"] > most
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(found[name].astype(np.int64)) for name in COUNTS), pa.array(failed), pa.array(~bad),
                 *(pa.array(found[name]) for name in SHARES)],
                ["doc_id", *COUNTS, "base_failed", "kept", *SHARES])

    schema = ["doc_id bigint", *(f"{name} bigint" for name in COUNTS), "base_failed boolean", "kept boolean",
              *(f"{name} double" for name in SHARES)]
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join(schema))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to all ``documents``."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
