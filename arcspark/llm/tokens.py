"""Encode texts with a SentencePiece byte-pair model, and decode them.

A text is cut into words where no piece can span the cut. The distinct words of a
task are encoded together, each once, in a lattice: all substrings are joined with
the piece table, which gives the edges, and a Viterbi fold over the edges' ends keeps
the best path to each character.

In a byte-pair model, the order of merges decides which path is best. A piece may
follow another if no merge over their border comes before the merges that build the
two. Exactly one path of such pieces reaches each character, and it is the model's
own encoding.

Characters that the model lacks become byte pieces, as does U+2581, which
the model would read as a blank; so decoding returns every text exactly.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.llm.text_arrays import bound_batches, row_blocks, span_hashes, text_bytes

BLANK = "▁"
#: Distinct words whose encoding a Python worker remembers.
REMEMBERED = 2_000_000
_NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceTable:
    """The model's pieces as bytes, the piece of each character and byte, and two tables for the lattice.

    Prefixes of pieces are numbered. ``longer`` has, sorted, ``prefix * len(pieces) + piece of the
    next character`` for each prefix that can grow, ``grown`` the prefix that results, and
    ``complete`` the piece that a prefix is, or -1.

    ``pairs`` has, sorted, ``left * len(pieces) + right`` for all pieces that merge, ``rank`` the place
    of that merge in the order of merges. ``built`` is the merge that builds a piece, 0 for
    characters, and ``left`` and ``right`` are what it merges.
    """

    pieces: list[bytes]
    char_piece: np.ndarray
    byte_piece: np.ndarray
    longer: np.ndarray
    grown: np.ndarray
    complete: np.ndarray
    pairs: np.ndarray
    rank: np.ndarray
    built: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _last_merge(name: str, ranks: dict[str, int]) -> int:
    """Where the last merge that builds a piece joins its two parts; 0 if merges never build it."""
    cuts = list(range(len(name) + 1))
    while len(cuts) > 3:
        rank, k = min((ranks.get(name[cuts[k - 1]:cuts[k + 1]], _NEVER), k) for k in range(1, len(cuts) - 1))
        if rank == _NEVER:
            return 0
        del cuts[k]
    return cuts[1]


def load_pieces(model_file: str) -> PieceTable:
    """Read a byte-pair model with byte fallback and no text normalisation; all characters in its pieces must be pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = [model.id_to_piece(i).replace(BLANK, " ") for i in range(n)]
    plain = {name: i for i, name in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    order = {score: k for k, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True), 1)}
    ranks = {name: order[model.get_score(i)] for name, i in plain.items()}

    char_piece = np.full(0x110000, -1, np.int32)
    built, left, right = np.zeros(n, np.int32), np.full(n, -1, np.int32), np.full(n, -1, np.int32)
    prefixes, complete, longer, pairs = {"": 0}, [-1], {}, {}
    for name, i in plain.items():
        for cut in range(1, len(name)):
            if name[:cut] in plain and name[cut:] in plain:
                pairs[plain[name[:cut]] * n + plain[name[cut:]]] = ranks[name]
        if len(name) == 1:
            char_piece[ord(name)] = i
        elif cut := _last_merge(name, ranks):
            built[i], left[i], right[i] = ranks[name], plain[name[:cut]], plain[name[cut:]]
        else:  # never in an encoding
            continue
        for size in range(1, len(name) + 1):
            if name[:size] not in prefixes:
                longer[prefixes[name[:size - 1]] * n + plain[name[size - 1]]] = prefixes[name[:size]] = len(prefixes)
                complete.append(-1)
        complete[prefixes[name]] = i

    byte_piece = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    data = [name.encode() if name in plain else b"" for name in names]
    for b, i in enumerate(byte_piece):
        data[i] = bytes([b])
    columns = lambda table: (np.array(sorted(table), np.int64), np.array([table[k] for k in sorted(table)], np.int32))
    return PieceTable(data, char_piece, byte_piece, *columns(longer), np.array(complete, np.int32), *columns(pairs), built, left, right)


def _look_up(keys: np.ndarray, values: np.ndarray, key: np.ndarray, missing: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return np.where(keys[at] == key, values[at], np.int32(missing))


def _edges(table: PieceTable, chars: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in all words: ``(start, stop, piece)``; a character without a piece is an edge with piece -1."""
    start = np.arange(len(chars))
    lacking = start[chars < 0]
    found = [(lacking, lacking + 1, chars[lacking])]
    start, prefix, size = start[chars >= 0], np.zeros((chars >= 0).sum(), np.int64), 0
    while len(start):
        prefix = _look_up(table.longer, table.grown, prefix * len(table.pieces) + chars[start + size], -1)
        size += 1
        start, prefix = start[prefix >= 0], prefix[prefix >= 0].astype(np.int64)
        piece = table.complete[prefix]
        found.append((start[piece >= 0], start[piece >= 0] + size, piece[piece >= 0]))
        more = start + size < word_end[start]
        start, prefix = start[more], prefix[more]
        more = chars[start + size] >= 0
        start, prefix = start[more], prefix[more]
    return tuple(np.concatenate(column) for column in zip(*found))


def _may_follow(table: PieceTable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each ``right`` piece may follow its ``left`` one.

    The merges that build the two are undone, latest first. Whatever then meets at the
    border must not merge before the next of them is due; of equal merges, the left comes first.
    """
    may = np.ones(len(left), bool)
    at = np.flatnonzero((left >= 0) & (right >= 0))
    left, right = left[at], right[at]
    left_due = right_due = np.full(len(at), _NEVER, np.int32)
    while len(at):
        left_built, right_built = table.built[left], table.built[right]
        merge = _look_up(table.pairs, table.rank, left.astype(np.int64) * len(table.pieces) + right, _NEVER)
        merge = np.maximum(merge, np.maximum(left_built, right_built))  # not before both are built
        crossed = (merge < left_due) & (merge <= right_due)
        may[at[crossed]] = False
        undo_right = right_built >= left_built
        left_due, right_due = np.where(undo_right, left_due, left_built), np.where(undo_right, right_built, right_due)
        left, right = np.where(undo_right, left, table.right[left]), np.where(undo_right, table.left[right], right)
        on = ~crossed & (left >= 0) & (right >= 0)
        at, left, right, left_due, right_due = at[on], left[on], right[on], left_due[on], right_due[on]
    return may


def encode_words(table: PieceTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of each word ``data[start:end]``: ``(pieces, bounds)``."""
    size = ends - starts
    text = data[_ranges(starts, size)]
    head = np.flatnonzero((text & 0xC0) != 0x80)
    chars = table.char_piece[np.frombuffer(text.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    word_stop = np.searchsorted(head, np.cumsum(size))
    start, stop, piece = _edges(table, chars, np.repeat(word_stop, np.diff(word_stop, prepend=0)))

    # where no edge spans a border, paths begin anew
    spans = np.cumsum(np.bincount(start + 1, minlength=len(chars) + 2) - np.bincount(stop, minlength=len(chars) + 2))
    border = np.flatnonzero(spans[:len(chars)] == 0)
    origin = border[np.searchsorted(border, start, "right") - 1]

    # the fold: all edges that end at the same distance from their origin, for all words at once
    last, came_from = np.full(len(chars) + 1, -1, np.int32), np.zeros(len(chars) + 1, np.int64)
    order = np.argsort(stop - origin, kind="stable")
    for edges in np.split(order, np.cumsum(np.bincount(stop - origin))[:-1]):
        before = np.where(start[edges] == origin[edges], -1, last[start[edges]])
        kept = edges[_may_follow(table, before, piece[edges])]
        last[stop[kept]], came_from[stop[kept]] = piece[kept], start[kept]

    # back along the paths, from the ends of all at once
    on_path = np.zeros(len(chars) + 1, bool)
    at = np.append(border[1:], len(chars)) if len(chars) else border
    while len(at):
        on_path[at] = True
        at = came_from[at]
        at = at[spans[at] > 0]
    stops = np.flatnonzero(on_path)
    path, first = last[stops], came_from[stops]

    # characters without a piece become their bytes
    head = np.append(head, len(text))
    count = np.where(path < 0, head[stops] - head[first], 1)
    ids = np.repeat(path, count)
    ids[ids < 0] = table.byte_piece[text[_ranges(head[first[path < 0]], count[path < 0])]]
    return ids, np.concatenate(([0], np.cumsum(count)))[np.searchsorted(stops, np.concatenate(([0], word_stop)), "right")]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class WordMemory:
    """Encodings of the words seen so far, found by the words' hashes."""

    def __init__(self) -> None:
        self.hashes, self.starts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.pieces = np.empty(0, np.int32)

    def encode(self, table: PieceTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in order, and how many each has."""
        hashes, one, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        if new.any():
            pieces, bounds = encode_words(table, data, starts[one[new]], ends[one[new]])
            self.starts = np.insert(self.starts, at[new], bounds[:-1] + len(self.pieces))
            self.lengths = np.insert(self.lengths, at[new], np.diff(bounds))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.pieces = np.concatenate((self.pieces, pieces))
        found = np.searchsorted(self.hashes, hashes)[word]
        return self.pieces[_ranges(self.starts[found], self.lengths[found])], self.lengths[found]


def _cut(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words start: at a text's start, before blanks that follow something else, and around control characters."""
    control = data < 32
    start = np.zeros(len(data), bool)
    start[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | control[1:] | control[:-1]
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(start)


#: Kept between the tasks of a Python worker, by model.
_memory: dict[str, WordMemory] = {}


def encode(text: Column, table) -> Column:
    """Piece ids of each text; ``table`` is a broadcast :class:`PieceTable`. Null and empty texts have none."""
    name = hashlib.sha256(b"\0".join(table.value.pieces)).hexdigest()

    def encode_batch(texts: pa.Array) -> pa.Array:
        memory = _memory.setdefault(name, WordMemory())
        out = []
        for a, b in row_blocks(texts):
            data, bounds = text_bytes(texts[a:b])
            full = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][full], 32)  # every text starts with a blank
            bounds = bounds + np.concatenate(([0], np.cumsum(full)))
            starts = _cut(data, bounds)
            pieces, lengths = memory.encode(table.value, data, starts, np.append(starts[1:], len(data)))
            at = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, bounds)]
            out.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(pieces)))
        return pa.chunked_array(out, pa.list_(pa.int32())).combine_chunks()

    return F.arrow_udf(encode_batch, "array<int>")(text)


def decode(ids: Column, table) -> Column:
    """The text that a list of piece ids stands for; no ids are an empty text."""

    def decode_batch(lists: pa.Array) -> pa.Array:
        pieces = table.value.pieces
        size = np.array([len(p) for p in pieces])
        begin, data = np.cumsum(size) - size, np.frombuffer(b"".join(pieces), np.uint8)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        text = data[_ranges(begin[flat], size[flat])]
        lengths = np.array([0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()], np.int64)
        at = np.concatenate(([0], np.cumsum(size[flat])))[np.concatenate(([0], np.cumsum(lengths)))]
        raw = text.tobytes()
        return pa.array([raw[i + (raw[i:i + 1] == b" "):j].decode("utf-8", "replace") for i, j in zip(at[:-1], at[1:])], pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)


def tokenise(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of a text column in ``ids``. The piece table is bounded by the model file."""
    bound_batches(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    return docs.withColumn(ids, encode(F.col(text), table))


def document_tokens(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    bound_batches(spark)
    table = spark.sparkContext.broadcast(load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.withColumn("token_ids", encode(F.col("text"), table))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), (decode(F.col("token_ids"), table) == F.col("text")).alias("exact"), "token_ids")
