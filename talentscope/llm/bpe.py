"""Encode texts with a word-level BPE vocabulary, and decode them again.

Long text is a tree of halves. Leaves are encoded on their own, on any worker.
Two neighbours are then joined by merging anew what lies around the cut, in a
window that doubles until its first token is one the left side had there, and
its last token one the right side had. Tokens beyond such a shared token can't
depend on what is before it, so the join is exact and rarely needs more than a
few tokens. Long words are halved in the same way.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import pairwise, repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ..operators.common import q
from .columns import free_name
from .texthash import slices

#: Code points of the longest text that is encoded in one piece.
LEAF = 1 << 14
#: Symbols of the longest part of a word that is merged without halving it.
RUN = 32
#: Words whose tokens a worker remembers; then it starts afresh.
REMEMBERED = 1 << 19
END_OF_WORD = "</w>"
#: More than any token number: no merge fits.
NONE = 1 << 32
#: White space that stands for special tokens, once the text's own is replaced.
MARKS = "\u2000\u2001\u2002\u2003"

WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}]+|[{MARKS}]")
#: Ends where a text can be cut so that both sides split into words as before:
#: between words, or inside a run of letters or of marks but not near an
#: apostrophe that may begin a short form.
CUT = regex.compile(r"[\s\p{N}]|\p{L}{4}(?=\p{L})|\p{L}(?=')|[^\s\p{L}\p{N}](?=[^\s\p{L}\p{N}'])|'(?='')")
INSIDE_WORD = regex.compile(r"\p{L}(?=\p{L})|[^\s\p{L}\p{N}](?=[^\s\p{L}\p{N}])")


def _byte_letters() -> str:
    """The letter by which vocabulary files write each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in plain else next(others)) for byte in range(256))


class Vocabulary(dict):
    """A vocabulary file; as a dictionary, the ids of each stretch of text between
    spaces met so far, and of each word in it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in content["model"]["merges"]]
        if any(new <= old for old, new in pairwise(m[2] for m in merges)):
            raise ValueError("merges must be numbered in the order in which they apply")
        self.merged = {(a, b): new for a, b, new in merges}
        self.parts = {new: (a, b) for a, b, new in merges}
        self.inner = [ids[letter] for letter in _byte_letters()]
        self.last = [ids[letter + END_OF_WORD] for letter in _byte_letters()]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        if len(self.special) > len(MARKS):
            raise ValueError(f"more than {len(MARKS)} special tokens")
        self.marks = {mark: array("I", [token]).tobytes() for mark, token in zip(MARKS, self.special.values())}
        self.tokens = {number: token for token, number in [*ids.items(), *self.special.items()]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, chunk: str) -> bytes:
        words = WORD.findall(chunk)
        if words == [chunk]:
            found = self.marks.get(chunk) or self.encode_word(chunk).tobytes()
        else:
            found = b"".join(map(self.__getitem__, words))
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = found
        return found

    # ------------------------------------------------------------- merging

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the earliest merge wherever it fits, until none fits."""
        while (new := min(map(self.merged.get, pairwise(symbols), repeat(NONE)), default=NONE)) != NONE:
            first, second = self.parts[new]
            out, done, at = [], 0, -1
            for _ in range(symbols.count(first)):
                at = symbols.index(first, at + 1)
                if at >= done and symbols[at + 1:at + 2] == [second]:
                    out += symbols[done:at]
                    out.append(new)
                    done = at + 2
            symbols = out + symbols[done:]
        return symbols

    def spell(self, tokens) -> list[int]:
        """The single symbols that ``tokens`` are made of."""
        out, waiting = [], list(reversed(tokens))
        while waiting:
            token = waiting.pop()
            if token in self.parts:
                waiting += reversed(self.parts[token])
            else:
                out.append(token)
        return out

    def join(self, left: array, right: array) -> array:
        """The tokens of two neighbouring stretches of text as one."""
        size = 1
        while left and right:
            before, after = left[-size:], right[:size]
            window = self.merge(self.spell(before + after))
            if ((size >= len(left) or window[0] == before[0])
                    and (size >= len(right) or window[-1] == after[-1])):
                return left[:-size] + array("I", window) + right[size:]
            size *= 2
        return left or right

    def join_all(self, parts: list[array]) -> array:
        """Join neighbours, then neighbours of the results, up to the whole."""
        while len(parts) > 1:
            parts = [self.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0] if parts else array("I")

    # ------------------------------------------------------------ encoding

    def encode_word(self, word: str, ends: bool = True) -> array:
        """The tokens of a word, or of the start of one that doesn't end here."""
        data = word.encode()
        symbols = [self.inner[byte] for byte in data]
        if ends:
            symbols[-1] = self.last[data[-1]]
        return self.join_all([array("I", self.merge(symbols[k:k + RUN])) for k in range(0, len(symbols), RUN)])

    def normalise(self, text: str) -> str:
        """Composed and lower-cased ``text``, with a mark for every special token."""
        for mark in MARKS:
            text = text.replace(mark, " ")
        pieces = self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]
        marks = dict(zip(self.special, MARKS))
        # One letter at a time, a capital sigma always becomes the same small one.
        return "".join(marks.get(piece) or unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                       for piece in pieces)

    def encode_part(self, part: str, ends: bool = True) -> array:
        """The tokens of normalised text, whose last word may go on after it."""
        tail = array("I")
        if not ends:
            last = next(WORD.finditer(part, part.rfind(" ") + 1))
            for last in WORD.finditer(part, last.end()):
                pass
            tail = self.encode_word(last[0], ends=False)
            part = part[:last.start()]
        return array("I", b"".join(map(self.__getitem__, part.split(" ")))) + tail

    def encode(self, text: str) -> array:
        """The tokens of a whole text."""
        return self.join_all([self.encode_part(*part) for part in halves(self.normalise(text))])

    def decode(self, tokens) -> str:
        """The tokens' strings, with a space between them; word ends stay marked."""
        return " ".join(map(self.tokens.__getitem__, tokens))


def halves(text: str, ends: bool = True, leaf: int | None = None) -> list[tuple[str, bool]]:
    """``text`` halved until no part exceeds ``leaf`` code points, each with
    whether its last word ends there. Text without a place to cut stays whole."""
    leaf = leaf or LEAF
    done, waiting = [], [(text, ends)]
    while waiting:
        part, ends = waiting.pop()
        cut = CUT.search(part, len(part) // 2) if len(part) > leaf else None
        if cut is None or cut.end() == len(part):
            done.append((part, ends))
        else:
            at = cut.end()
            waiting += [(part[at:], ends), (part[:at], not INSIDE_WORD.match(part, at - 1))]
    return done


@lru_cache(2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary file at ``path``, read once per Python process."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with its text replaced by ``output``: the ids of the text's
    tokens, as little-endian unsigned 32-bit integers.

    Strings of special tokens inside a text become those tokens. NULL and empty
    texts, and texts of white space alone, have no ids. Repeated rows are each
    encoded; an empty table stays empty. ``vocabulary_file`` must exist on every
    worker.

    Texts beyond ``LEAF`` code points are dealt out in halves, so that a few
    very long texts occupy many workers.
    """
    row, part, ids, text = (free_name(docs, name) for name in ("row", "part", "ids", "text_"))
    rest = [c for c in docs.columns if c.lower() not in (text_column.lower(), output.lower())]
    texts = docs.select(*map(q, rest), F.monotonically_increasing_id().alias(row),
                        F.coalesce(q(text_column), F.lit("")).alias(text))
    is_long = F.char_length(text) > LEAF

    def encode(batches):
        vocabulary = load_vocabulary(vocabulary_file)
        for batch in batches:
            for a, b in slices(batch[text]):
                some = batch.slice(a, b - a)
                found = [vocabulary.encode(whole).tobytes() for whole in some[text].to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(found, pa.binary())],
                                                 [*some.schema.names[:-1], ids])

    def cut(batches):
        vocabulary = load_vocabulary(vocabulary_file)
        for batch in batches:
            for number, whole in zip(batch[row].to_pylist(), batch[text]):
                parts = halves(vocabulary.normalise(whole.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(parts)), pa.array(range(len(parts)), pa.int32()),
                     pa.array([ends for _, ends in parts]), pa.array([text for text, _ in parts])],
                    [row, part, "ends", text])

    def encode_parts(batches):
        vocabulary = load_vocabulary(vocabulary_file)
        for batch in batches:
            found = [vocabulary.encode_part(some, ends).tobytes()
                     for some, ends in zip(batch[text].to_pylist(), batch["ends"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch[row], batch[part], pa.array(found, pa.binary())], [row, part, ids])

    def join(parts: pa.Table) -> pa.Table:
        encoded = [array("I", found) for found in parts.sort_by(part)[ids].to_pylist()]
        whole = load_vocabulary(vocabulary_file).join_all(encoded).tobytes()
        return pa.table({row: parts[row][:1], ids: pa.array([whole], pa.binary())})

    kept = texts.select(*map(q, rest)).schema
    short = texts.where(~is_long).drop(row).mapInArrow(encode, StructType([*kept, StructField(ids, BinaryType())]))
    joined = (texts.where(is_long).select(row, text)
              .mapInArrow(cut, f"{row} long, {part} int, ends boolean, {text} string")
              .repartition(row, part).mapInArrow(encode_parts, f"{row} long, {part} int, {ids} binary")
              .groupBy(row).applyInArrow(join, f"{row} long, {ids} binary"))
    long = texts.where(is_long).drop(text).join(joined, row).drop(row)
    return short.unionByName(long).withColumnRenamed(ids, output)


def decode_texts(encoded: DataFrame, vocabulary_file: str, ids_column: str = "ids", output: str = "decoded") -> DataFrame:
    """``encoded`` with ``output``: the text of the tokens in ``ids_column``,
    which is '' where that is empty or NULL."""
    rest = encoded.drop(output)

    def decode(batches):
        vocabulary = load_vocabulary(vocabulary_file)
        for batch in batches:
            for a, b in slices(batch[ids_column]):
                some = batch.slice(a, b - a)
                found = [vocabulary.decode(array("I", ids or b"")) for ids in some[ids_column].to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(found, pa.string())], [*some.schema.names, output])

    return rest.mapInArrow(decode, StructType([*rest.schema, StructField(output, StringType())]))
