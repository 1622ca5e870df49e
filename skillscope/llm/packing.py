"""Training sequences packed from documents that resemble each other.

Documents are dealt into shards of bounded size, those that share rare words into
the same one. To that end, every document names a few of its words, chosen by their
hash, and goes where the rarest of them goes that some other documents name as well. So
related documents meet however large the corpus is. Each shard builds a BM25
inverted index over the words of its documents. A sequence starts with an
unused document, which asks the index for its nearest unused neighbours, and
these fill the sequence one after another. What does not fit starts the next
sequence, so only the last sequence of a shard has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillscope.llm.tables import sent_if_small, stored
from skillscope.llm.words import GOLDEN, mix, piece_hashes, slices, word_hashes


_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
#: Kind of each byte; bytes outside ASCII are of kind ``_OTHER``.
_KIND = np.array(
    [
        _OTHER if b >= 128 else _SPACE if b == 32 or 9 <= b <= 13 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
#: Whether a piece begins between two bytes, by 8 * kind of the first + kind of the second.
_BEGINS = np.zeros(40, bool)
for _before, _after in (
    *((_SPACE, k) for k in (_LETTER, _DIGIT, _MARK, _OTHER)),
    (_LETTER, _DIGIT), (_LETTER, _MARK), (_DIGIT, _LETTER), (_DIGIT, _DIGIT), (_DIGIT, _MARK), (_MARK, _DIGIT),
):
    _BEGINS[8 * _before + _after] = True
_VALUE = np.where(_KIND == _SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN))
_PROBE = "It's 'Tis; DON'T join, 42 (of 1999)\n\n x2y \t End..."


class TextEncoder:
    """Token ids of texts, as the tokenizer gives them for each whole text.

    Many tokenizers drop white space, ignore case and never join letters to the
    digits or marks after them. Their texts are cut at such places, and a piece
    that comes up again takes its ids from a table of ``slots`` places, in which
    new pieces replace old ones. Pieces are told apart by 64-bit hashes. Texts
    of other tokenizers, and texts that spell out a special token, are encoded
    whole."""

    def __init__(self, path: str, slots: int = 1 << 20, width: int = 10):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = (self._ids("\0") or [-1])[-1]
        self.keys, self.lengths = np.zeros(slots, np.uint64), np.zeros(slots, np.uint8)
        self.ids = np.zeros((slots, width), np.uint32)
        self.in_pieces = self._from_pieces(pa.array([_PROBE]))[0].tolist() == self._ids(_PROBE)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces, one after another, and how many each has. The
        pieces are encoded as one text with a null character after each, whose
        token shows where a piece ends."""
        text = " \0 ".join([*pieces, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) == len(pieces):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        # A piece holds a null character itself.
        single = [self._ids(piece) for piece in pieces]
        return np.array(list(chain.from_iterable(single)), np.uint32), np.array([len(ids) for ids in single], np.int64)

    def _remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Put the ids of new pieces into the table, one piece a slot. Very
        long pieces are left out."""
        short = np.flatnonzero(lengths <= self.ids.shape[1])
        slot, one = np.unique(keys[short] & np.uint64(len(self.keys) - 1), return_index=True)
        kept = short[one]
        self.keys[slot], self.lengths[slot] = keys[kept], lengths[kept]
        place = _places(lengths[kept])
        self.ids[np.repeat(slot, lengths[kept]), place] = ids[np.repeat((np.cumsum(lengths) - lengths)[kept], lengths[kept]) + place]

    def _from_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if at[0] == at[-1]:
            return [np.zeros(0, np.uint32)] * len(texts)
        raw, at = np.frombuffer(data, np.uint8, at[-1])[at[0] :], at - at[0]
        kind = _KIND[raw]
        begins = np.ones(len(raw), bool)
        begins[1:] = _BEGINS[8 * kind[:-1] + kind[1:]]
        begins[at[:-1][at[:-1] < len(raw)]] = True
        starts = np.flatnonzero(begins)
        # A capital before a byte outside ASCII may carry an accent that its small letter has another character for.
        capital = (raw >= 65) & (raw <= 90)
        capital[:-1] &= raw[1:] < 128
        keys = piece_hashes(_VALUE[raw + 32 * capital.astype(np.uint8)], starts)

        slot = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        known = self.keys[slot] == keys
        unknown = np.flatnonzero(~known)
        fresh, first, which = np.unique(keys[unknown], return_index=True, return_inverse=True)
        ends, whole = np.append(starts[1:], len(raw)), raw.tobytes()
        asked = unknown[first]
        new, waiting = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], zip(starts[asked].tolist(), ends[asked].tolist(), strict=True)
        while some := [whole[i:j].decode() for i, j in islice(waiting, 128)]:  # the tokenizer's own results take far more memory than ids
            new.append(self._encode_pieces(some))
        new_ids, new_lengths = map(np.concatenate, zip(*new, strict=True))

        length = self.lengths[slot].astype(np.int64)
        length[unknown] = new_lengths[which]
        until = np.cumsum(length)
        result = np.empty(until[-1], np.uint32)
        for pieces, source, begin in (
            (np.flatnonzero(known), self.ids.ravel(), slot[known] * self.ids.shape[1]),
            (unknown, new_ids, (np.cumsum(new_lengths) - new_lengths)[which]),
        ):
            n = length[pieces]
            place = _places(n)
            result[np.repeat(until[pieces] - n, n) + place] = source[np.repeat(begin, n) + place]
        self._remember(fresh, new_ids, new_lengths)
        return np.split(result, np.append(0, until)[np.searchsorted(starts, at[1:-1])])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; there must be no null."""
        if not self.in_pieces:
            return [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        result = self._from_pieces(texts)
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                result[i] = np.array(self._ids(texts[int(i)].as_py()), np.uint32)
        return result


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary file."""
    return TextEncoder(path)


class LexicalIndex:
    """BM25 inverted index over the texts of one shard."""

    def __init__(self, texts: pa.Array, query_terms: int = 24, k1: float = 1.2, b: float = 0.75):
        self.documents, self.query_terms = len(texts), query_terms
        keys, lengths = [], []
        for start, end in slices(texts):
            words, bounds, _ = word_hashes(texts.slice(start, end - start))
            owner = np.repeat(np.arange(start, end, dtype=np.uint64), np.diff(bounds))
            keys.append((words >> np.uint64(24) << np.uint64(24)) | owner)
            lengths.append(np.diff(bounds))
        length = np.concatenate(lengths).astype(np.float32) if lengths else np.ones(0, np.float32)
        entries = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        del keys
        entries.sort()
        new = np.flatnonzero(np.diff(entries, prepend=~entries[:1]))
        often = np.diff(new, append=len(entries)).astype(np.float32)
        entries = entries[new]
        terms = entries >> np.uint64(24)
        spread = np.diff(np.flatnonzero(np.diff(terms, prepend=~terms[:1])), append=len(terms))
        del new, terms
        shared = np.repeat(spread > 1, spread)  # a word of one document finds no neighbour
        self.owner = (entries[shared] & np.uint64((1 << 24) - 1)).astype(np.int32)
        often, spread = often[shared], spread[spread > 1]
        del entries, shared
        rarity = np.repeat(np.log(1 + (self.documents - spread + 0.5) / (spread + 0.5)).astype(np.float32), spread)
        norm = np.float32(k1) * (np.float32(1 - b) + np.float32(b) * length / max(float(length.mean()) if len(length) else 0, 1))
        self.impact = rarity * often * np.float32(k1 + 1) / (often + norm[self.owner])
        self.term_start = np.concatenate([[0], np.cumsum(spread)])
        # Each document's words by falling impact: both fit into one sorting key.
        order = np.argsort((self.owner.astype(np.uint64) << np.uint64(32)) | (~self.impact.view(np.uint32)).astype(np.uint64))
        self.by_document = np.repeat(np.arange(len(spread), dtype=np.int32), spread)[order]
        self.document_start = np.searchsorted(self.owner[order], np.arange(self.documents + 1))

    def neighbours(self, document: int) -> np.ndarray:
        """Scores of all documents for the most telling words of one."""
        start = self.document_start[document]
        asked = self.by_document[start : min(start + self.query_terms, self.document_start[document + 1])]
        if not len(asked):
            return np.zeros(self.documents)
        places = np.concatenate([np.arange(self.term_start[t], self.term_start[t + 1]) for t in asked])
        return np.bincount(self.owner[places], self.impact[places], self.documents)


def fill_sequences(lengths: list[int], index: LexicalIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut and place all documents: (document, start, length, sequence,
    offset) of every piece, in order."""
    unused = np.ones(len(lengths), bool)
    oldest, sequence, offset = 0, 0, 0
    queue: list[int] = []
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        if queue:
            document = queue.pop()
        else:
            while oldest < len(lengths) and not unused[oldest]:
                oldest += 1
            if oldest == len(lengths):
                return
            document = oldest
        unused[document] = False
        start = 0
        while start < lengths[document]:
            piece = min(lengths[document] - start, window - offset)
            yield document, start, piece, sequence, offset
            start, offset = start + piece, offset + piece
            if offset == window:
                sequence, offset = sequence + 1, 0
                queue = []
        if not queue:
            scores = index.neighbours(document)
            scores[~unused] = 0
            near = np.flatnonzero(scores)
            if len(near) > 64:
                near = near[np.argpartition(scores[near], -64)[-64:]]
            queue = near[np.argsort(scores[near], kind="stable")].tolist()


#: Documents that make a group worth its own place.
FEW = 4


def _named_words(count: int):
    """The ``count`` words of each text with the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                part = batch.slice(start, end - start)
                words, bounds, _ = word_hashes(part.column(0))
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(part)), sizes)
                # The smallest are among those below a limit that leaves several times as many.
                low = np.flatnonzero(words / 2.0**64 * sizes[owner] <= 8 * count)
                order = low[np.lexsort((words[low], owner[low]))]
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(owner[order]) != 0) | (words[order][1:] != words[order][:-1])
                order = order[new]
                first = np.searchsorted(owner[order], owner[order])
                order = order[np.arange(len(order)) - first < count]
                rows = pa.array(owner[order])
                yield pa.record_batch([*(c.take(rows) for c in part.columns[1:]), pa.array(words[order].view(np.int64))], [*part.schema.names[1:], "word"])

    return run


def related_documents(rows: DataFrame, part_bytes: int, words: int = 16) -> DataFrame:
    """Group rows of ``id, digest, text`` by the rarest named word that they share
    with others: ``id, digest, word, parts``. Words whose documents hold
    more than ``part_bytes`` are spread over several parts."""
    kind = rows.schema["id"].dataType.simpleString()
    named = rows.select("text", "id", "digest", F.octet_length("text").alias("bytes"))
    named = stored(named.mapInArrow(_named_words(words), f"id {kind}, digest long, bytes int, word long"), "named")
    common = named.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    size = F.sum("bytes") / F.size(F.collect_set("word"))  # of all rows of this id and text
    # The rarest of those that enough documents name, or else the most common one.
    order = F.struct(F.when(F.col("n") >= FEW, F.col("n")).otherwise(2**62 - F.col("n")), "word")
    chosen = named.join(common, "word").groupBy("id", "digest").agg(F.min(order)["word"].alias("word"), size.alias("bytes"))
    chosen = stored(chosen, "chosen")
    parts = chosen.groupBy("word").agg(F.ceil(F.sum("bytes") / part_bytes).cast("int").alias("parts"))
    return stored(chosen.join(parts, "word").select("id", "digest", "word", "parts"), "places")


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens, one row
    per piece: ``id_col``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (its token ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A document is encoded without special tokens and ends with ``end_id``; null
    and empty texts consist of that token alone. ``vocabulary`` is a tokenizer
    file that every worker can open, by default ``word_bpe_49k.json`` in the
    folder ``TOKENIZER_DIR``. Repeated rows are each packed. Other columns are
    ignored, and an empty table gives an empty result. Shards hold about
    ``shard_bytes`` of text, and word statistics are those of the shard.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(shard: pa.Table) -> pa.Table:
        encoder = text_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        texts = shard.column("text").combine_chunks()
        tokens = []
        for start, end in slices(texts, 1 << 18):
            tokens += [np.append(ids, np.uint32(end_id)).astype("<u4") for ids in encoder.encode(texts.slice(start, end - start))]
        pieces = list(fill_sequences([len(ids) for ids in tokens], LexicalIndex(texts), window))
        document, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        first = shard.column("shard")[0].as_py() << 32
        return pa.table(
            {
                "id": shard.column("id").take(pa.array(document)),
                "start": start,
                "length": length,
                "ids": pa.array([tokens[d][s : s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
                "doc_tokens": np.array([len(tokens[d]) for d in document], np.int64),
                "sequence_id": sequence + first,
                "offset": offset,
            }
        )

    places = related_documents(rows, shard_bytes // 8).withColumnsRenamed({"id": "id_of", "digest": "digest_of"})
    row = F.xxhash64(F.monotonically_increasing_id())
    met = rows.withColumn("row", row).join(sent_if_small(places), F.col("id").eqNullSafe(F.col("id_of")) & (F.col("digest") == F.col("digest_of")), "left")
    # A document that shares no word goes anywhere.
    place = F.when(F.col("word").isNull(), F.col("row")).otherwise(F.xxhash64("word", F.pmod("row", "parts")))
    dealt = met.select("id", "text", F.pmod(place, F.lit(shards)).alias("shard"))
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return dealt.groupBy("shard").applyInArrow(pack, schema).withColumnRenamed("id", id_col)
