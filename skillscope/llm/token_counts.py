"""Token totals of a corpus for every context limit, from one histogram.

Documents are counted by their encoded length. Running sums over that
histogram answer, for any context limit, how many tokens remain if longer
documents are cut there, how many documents are cut, and which share of the
documents fits. The histogram has a row per distinct length, however many
documents there are.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space that are too long for the pattern, up to what it would take as one piece.
_LONG_BLANK = re.compile(r"\s{100000,}(?=\s\S|\Z)")
#: Lengths summed by one window group.
_STRIDE = 4096


@lru_cache(maxsize=4)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded_length(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text."""
    total = start = 0
    for blank in _LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
        total += len(encoding.encode_ordinary(text[start : blank.start()])) + len(encoding._encode_single_piece(blank[0]))
        start = blank.end()
    return total + len(encoding.encode_ordinary(text[start:]))


def length_histogram(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """How many documents have each encoded length: ``tokens, documents``.

    ``vocabulary`` is a rank file that every worker can open, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. Null and empty
    texts have length 0. Repeated rows count each time. An empty table gives an
    empty histogram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            lengths = [encoded_length(encoding, text.as_py() or "") for text in batch.column(0)]
            tokens, documents = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.record_batch({"tokens": tokens, "documents": documents.astype(np.int64)})

    return docs.select(text_col).mapInArrow(count, "tokens long, documents long").groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Running sums over a length histogram, one row per length:

    ``tokens`` (the length), ``documents`` (of that length), ``longer``
    (documents beyond it), ``kept_whole`` (tokens in documents up to it),
    ``truncated_total`` (tokens left when every document is cut at this
    length), ``all_tokens``, and ``quantile`` (share of documents up to it).

    For a context limit between two lengths, take the row of the lower one:
    the truncated total is ``kept_whole + limit * longer``.
    """
    rows = histogram.withColumn("stride", F.floor(F.col("tokens") / _STRIDE)).withColumn("mass", F.col("tokens") * F.col("documents"))
    strides = rows.groupBy("stride").agg(F.sum("documents").alias("d"), F.sum("mass").alias("m"))
    everything = Window.orderBy("stride").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("stride").rowsBetween(Window.unboundedPreceding, -1)
    strides = strides.select(
        "stride",
        F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("m_before"),
        F.sum("d").over(everything).alias("d_all"),
        F.sum("m").over(everything).alias("all_tokens"),
    )
    upto = Window.partitionBy("stride").orderBy("tokens").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(strides, "stride")
        .withColumn("fitting", F.col("d_before") + F.sum("documents").over(upto))
        .withColumn("kept_whole", F.col("m_before") + F.sum("mass").over(upto))
        .withColumn("longer", F.col("d_all") - F.col("fitting"))
        .select(
            "tokens", "documents", "longer", "kept_whole",
            (F.col("kept_whole") + F.col("tokens") * F.col("longer")).alias("truncated_total"),
            "all_tokens",
            (F.col("fitting") / F.col("d_all")).alias("quantile"),
        )
    )
