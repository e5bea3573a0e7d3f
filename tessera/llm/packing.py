"""Packs tokenised documents into training sequences of a fixed length, by bounded-space best fit.

Each task packs the documents it reads as they come. A fixed number of sequences stays open; a bitset
holds which amounts of free space they have, so the open sequence with the least free space that still
takes a piece is found by one shift. When no open sequence takes a piece and all places are in use, the
fullest one closes. No task needs another's state, nothing is shuffled, and memory is bounded.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.words import text_bytes

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
_CACHED_WORDS = 250_000
_LONGEST_CACHED = 64
_BLOCK_BYTES = 6 << 20  # text whose words are looked up together
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_SPACE = "\t\n\x0b\x0c\r "
_IS_SPACE, _IS_MARK, _IS_LETTER = np.zeros((3, 256), bool)
_IS_SPACE[list(_SPACE.encode())] = True
_IS_LETTER[list((_ALPHABET + _ALPHABET.upper()).encode())] = True
_IS_MARK[33:127] = ~_IS_LETTER[33:127]


class WordTokenizer:
    """Token ids of whole texts, from the ids of their words.

    For vocabularies whose pre-tokeniser never lets a token span white space and drops the white
    space itself, a text's ids are its words' ids in a row. Each distinct word of some texts is looked up
    once, and encoded only if the worker's store lacks it (a full store keeps the latest texts' words). Where the vocabulary
    always parts a letter from an ASCII mark or digit after it, words are cut there, so that fewer are distinct."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.ignores_case = all(self._ids(c.upper()) == self._ids(c) for c in _ALPHABET)
        self.parts_marks = all(self._pieces(a + chr(b)) > 1 for a in _ALPHABET + _ALPHABET.upper() + "é" for b in np.flatnonzero(_IS_MARK))
        # Lower-case letters reach the model as they are, unless a vocabulary splits or prefixes them.
        self.keeps_letters = self._pieces(_ALPHABET) == 1 and self._ids(_ALPHABET) == self._of_letters(_ALPHABET)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _of_letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _pieces(self, word: str) -> int:
        """How many pieces of a word the model sees."""
        return len(self.tokenizer.pre_tokenizer.pre_tokenize_str(word)) if self.tokenizer.pre_tokenizer else 1

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that may have white space around them."""
        out, others = {}, []
        for word in words:
            bare = word.strip(_SPACE)
            if self.keeps_letters and bare.isascii() and bare.isalpha() and bare.islower():
                out[word] = array("I", self._of_letters(bare)).tobytes()
            else:
                others.append(word)
        if others:
            enc = self.tokenizer.encode([w.strip(_SPACE) for w in others], is_pretokenized=True, add_special_tokens=False)
            raw, cuts = array("I", enc.ids).tobytes(), np.searchsorted(np.array(enc.word_ids, np.int64), np.arange(len(others) + 1)).tolist()
            out.update((w, raw[4 * a: 4 * b]) for w, a, b in zip(others, cuts[:-1], cuts[1:], strict=True))
        return out

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        fresh = self._encode([words[i] for i in new])
        for i in new:
            found[i] = fresh[words[i]]
        if len(self.known) + len(fresh) > _CACHED_WORDS:  # frequent words are among the latest
            self.known, fresh = {}, dict(zip(words[:_CACHED_WORDS], found, strict=False))
        self.known.update((w, ids) for w, ids in fresh.items() if len(w) <= _LONGEST_CACHED)
        return found

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words with the white space before them, and the number of words before each text and after the last."""
        data, offsets = text_bytes(texts)
        data, offsets = data[offsets[0]: offsets[-1]], offsets - offsets[0]
        space = _IS_SPACE[data]
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = space[1:] & ~space[:-1]
        if self.parts_marks:
            letter = _IS_LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ but × and ÷
            starts[1:-1] |= letter[:-1] & _IS_MARK[data[1:]]
        starts[offsets] = True
        edges = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges.astype("<i4")), pa.py_buffer(data)])
        return words, np.searchsorted(edges, offsets)

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Unsigned 32-bit ids of each text; NULL counts as an empty text."""
        sizes_so_far = np.append(0, pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64))
        end = 0
        while (at := end) < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes_so_far, sizes_so_far[at] + _BLOCK_BYTES, "right")) - 1)
            own = texts.slice(at, end - at).fill_null("")
            special = np.zeros(len(own), bool)
            for token in self.special:
                special |= pc.match_substring(own, token, ignore_case=True).to_numpy(zero_copy_only=False)
            if self.ignores_case:
                own = pc.ascii_lower(own)
            words, bounds = self._words(own)
            words = words.dictionary_encode()
            ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            stored, begins = np.frombuffer(b"".join(ids), np.uint32), sizes.cumsum() - sizes
            which = words.indices.to_numpy()
            for i, whole in enumerate(special.tolist()):
                if whole:  # special tokens are found in the text as it is
                    yield np.array(self._ids(texts[at + i].as_py()), np.uint32)
                    continue
                word = which[bounds[i]: bounds[i + 1]]
                n = sizes[word]
                ends = n.cumsum()
                yield stored[np.repeat(begins[word] - ends + n, n) + np.arange(n.sum())]


class OpenSequences:
    """At most ``places`` open sequences of ``capacity`` tokens, found by free space."""

    def __init__(self, capacity: int, places: int, first_id: int):
        self.capacity, self.places, self.next_id = capacity, places, first_id
        self.free = 0  # bit f is set while some open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _take(self, free: int) -> int:
        own = self.by_free[free]
        sequence = own.pop()
        if not own:
            self.free ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.count == self.places:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   places: int = 1024) -> DataFrame:
    """Where every piece of every document goes: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.

    A document is its token ids followed by ``end_id``; a NULL or empty text is ``end_id`` alone.
    Only documents longer than ``capacity`` are cut, into pieces of ``capacity`` tokens and a rest.
    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the CRC-32 of the
    piece's little-endian 32-bit ids. Pieces of a sequence leave no gaps. Repeated rows are packed
    again each time; a NULL ``doc_id`` is kept. Columns other than ``doc_id`` and ``text`` are not
    read. Within each batch of rows the longest pieces are placed first. ``tokenizer_path`` must be
    readable on every executor.
    """
    end = np.array([end_id], "<u4")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *[
        (c, pa.int64()) for c in ("start", "length", "ids_crc32", "sequence_id", "offset")]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        open_ones = OpenSequences(capacity, places, TaskContext.get().partitionId() << 40)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(tokenizer.ids(batch.column("text"))):
                ids = np.concatenate([ids, end])
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at: at + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part))
            places_of = np.empty((len(rows), 2), np.int64)
            for i in np.argsort(-np.array(lengths), kind="stable").tolist():
                places_of[i] = open_ones.place(lengths[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *[pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
                 pa.array(places_of[:, 0]), pa.array(places_of[:, 1])], schema=schema)
            del batch
            pa.default_memory_pool().release_unused()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens. ``tokenizer`` is the path of a vocabulary file; by
    default ``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
