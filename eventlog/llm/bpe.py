"""BPE encoding and decoding with a public word-level vocabulary file.

Reads the vocabulary and merges of a ``tokenizers`` JSON file whose words are
lower-cased, split by a pattern, mapped to one character per byte and closed
by an end-of-word mark.  A task merges each distinct piece of text once.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from eventlog.llm import hashing

#: A rank above all merges: the pair does not merge.
NEVER = 1 << 30
#: Words of more bytes take their merges from a heap instead of a scan.
SHORT = 64
#: Distinct pieces a Python worker remembers, and as many older ones.
MEMORY = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable Latin-1, else one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Tokenizer:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, pattern = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)").finditer
        self.split = regex.compile(r"\P{White_Space}+").findall
        self.controls = regex.compile(r"[\x1c-\x1f]").search
        self.find_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.inner, self.last = (np.array([vocabulary[c + e] for c in byte_characters()]) for e in ("", end))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.by_key = np.argsort(keys)
        self.keys = np.append(keys[self.by_key], np.iinfo(np.int64).max)
        # Ranks of the merges of two bytes, inside a word and at its end.
        self.byte_ranks, self.end_ranks = (self._ranks(self.inner[:, None], right[None, :]).ravel() for right in (self.inner, self.last))
        # Ids, as 32-bit integers, of words and of pieces of text without white
        # space: those met lately, and those before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merges of these pairs; a part of -1 never merges."""
        pairs = left << 32 | right
        at = np.searchsorted(self.keys, pairs)
        found = (self.keys[at] == pairs) & (right >= 0)
        return np.where(found, self.by_key[np.where(found, at, 0)], NEVER)

    def _merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge many words of at most ``width`` bytes at once.

        Each row holds a word's parts and the ranks of the boundaries between
        them.  Every round removes each word's lowest, leftmost boundary and
        refreshes the ranks beside it, until no boundary can merge.
        """
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), np.uint8).reshape(-1, width + 1)
        column, row = np.arange(width + 1), np.arange(len(words))
        parts = np.where(column < sizes[:, None], self.inner[data], -1)
        parts[row, sizes - 1] = self.last[data[row, sizes - 1]]
        pairs = data[:, :-1].astype(np.int64) << 8 | data[:, 1:]
        ranks = np.where(column[1:] < sizes[:, None], self.byte_ranks[pairs], NEVER)
        ends = row[sizes > 1]
        at = sizes[ends] - 2
        ranks[ends, at] = self.end_ranks[pairs[ends, at]]
        out, of = [b""] * len(words), np.arange(len(words))
        while len(parts):
            low, at = ranks.min(axis=1), ranks.argmin(axis=1)
            done = low == NEVER
            ids, stride = parts[done].astype(np.int32).tobytes(), 4 * (width + 1)
            for k, (word, n) in enumerate(zip(of[done].tolist(), (parts[done] >= 0).sum(axis=1).tolist())):
                out[word] = ids[k * stride : k * stride + 4 * n]
            parts, ranks, of, low, at = (x[~done] for x in (parts, ranks, of, low, at))
            row = np.arange(len(parts))
            parts[row, at] = self.merged[low]
            parts[:, :-1] = np.where(column[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(column[:-2] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[row, at] = self._ranks(parts[row, at], parts[row, at + 1])
            inner = row[at > 0]
            left = at[inner] - 1
            ranks[inner, left] = self._ranks(parts[inner, left], parts[inner, left + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges in the same order, in n log n steps."""
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        first = self._ranks(parts[:-1], parts[1:]).tolist()
        parts = parts.tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = lambda a, b: int(self._ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            low, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = int(self.merged[low]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := rank(a, b)) < NEVER:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def _unknown(self, pieces: set[str]) -> set[str]:
        """Those of ``pieces`` not remembered; the others are in ``known`` now."""
        new = pieces.difference(self.known)
        seen = {p: ids for p in new if (ids := self.older.get(p)) is not None}
        self.known |= seen
        return new.difference(seen)

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of all ``pieces``, and of the words in new ones, into ``known``."""
        if len(self.known) > MEMORY:
            self.older, self.known = self.known, {}
        new = self._unknown(pieces)
        split = {p: self.find_words(p) for p in new if not p.isalpha()}
        words = new.difference(split) | self._unknown({w for ws in split.values() for w in ws})
        coded = sorted([(w.encode(), w) for w in words], key=lambda pair: len(pair[0]))
        while coded and len(coded[-1][0]) > SHORT:
            word, name = coded.pop()
            self.known[name] = self._merge_long(word)
        for low in range(0, len(coded), 4096):
            some, names = zip(*coded[low : low + 4096])
            self.known.update(zip(names, self._merge_short(some, len(some[-1]))))
        self.known.update({p: b"".join([self.known[w] for w in ws]) for p, ws in split.items()})

    def _plain(self, text: str) -> list[str]:
        # Lower-casing is by character: a final sigma is not special.  ``split``
        # takes four control characters for white space, unlike the pattern.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.split(text) if self.controls(text) else text.split()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; special tokens written in it become theirs."""
        runs = []
        for text in texts:
            start, run = 0, []
            for match in self.find_special(text):
                run += [self._plain(text[start : match.start()]), self.special[match[0]]]
                start = match.end()
            runs.append([*run, self._plain(text[start:] if start else text)])
        self._learn(set().union(*(pieces for run in runs for pieces in run[::2])))
        ids = [b"".join([part.to_bytes(4, "little") if k % 2 else b"".join(map(self.known.__getitem__, part))
                         for k, part in enumerate(run)]) for run in runs]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list as the vocabulary writes them, joined by a space."""
        ids = ids.fill_null([]) if ids.null_count else ids
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(ids.flatten())), " ")


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _add_columns(df: DataFrame, read: str, added: dict, fill, then=None) -> DataFrame:
    """``df`` with the ``added`` columns (name to type), which ``fill`` makes
    from an Arrow array of column ``read``; columns of these names are replaced.
    ``then`` is as for :func:`encode_texts`."""
    df = df.drop(*added)
    schema = StructType([*df.schema.fields])
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, read) if pa.types.is_string(batch.column(read).type) else [batch]:
                yield pa.RecordBatch.from_arrays([*part.columns, *fill(part.column(read))], [*part.schema.names, *added])

    if then is None:
        return df.mapInArrow(run, schema)
    step, result = then
    return df.mapInArrow(lambda batches: step(run(batches)), result)


def encode_texts(docs: DataFrame, definition: str, text: str = "text", decoded: str | None = None, then=None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text, and, where
    ``decoded`` names a column, the text that these ids decode to.

    ``definition`` is the content of the vocabulary file.  Special tokens
    written in a text become their ids; none are added.  Null is encoded as
    the empty text, which has no ids.

    ``then``, a function and a schema as ``mapInArrow`` takes them, is a next
    step on the result in the same Python process.  As a ``mapInArrow`` of its own
    it would have a second process for each task, and since Spark uses idle
    processes again for any step, each would come to hold a vocabulary.
    """
    def fill(texts: pa.Array) -> list[pa.Array]:
        tokenizer = load(definition)
        ids = tokenizer.encode(texts.fill_null("").to_pylist())
        return [ids] if decoded is None else [ids, tokenizer.decode(ids)]

    added = {"ids": ArrayType(IntegerType())} | ({} if decoded is None else {decoded: StringType()})
    return _add_columns(docs, text, added, fill, then)


def decode_ids(df: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text of the token ids (null: empty)."""
    def fill(lists: pa.Array) -> list[pa.Array]:
        return [load(definition).decode(lists)]

    return _add_columns(df, ids, {"decoded": StringType()}, fill)
