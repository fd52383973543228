"""Token ids of whole texts, computed in Arrow batches next to the data.

For tokenizers that ignore case, drop white space and part letters from
punctuation: a word then has the same ids wherever it stands, and so have its
letters and the marks after it. A worker encodes each of these once, keeps them
from task to task, and looks them up from then on. Its tables are emptied when
full. For any other tokenizer each text is encoded as a whole.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import SparkSession

# Words a worker remembers: about 100 MB.
REMEMBERED_WORDS = 600_000
# Text that is split into words at a time; a longer text is one slice.
SLICE_BYTES = 8 << 20

# Without the dotted capital I, whose lower case is two characters, the second one a mark.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
PROBE = "Straße, ÉTÉ. a-b; Words:\n\twords... don't?! 12"


def load_vocabulary(spark: SparkSession, tokenizer_file: str) -> tuple:
    """The tokenizer's definition (a file of fixed size, a few MB) and its digest, for use in tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    return hashlib.sha1(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)


class Remembered(dict):
    """Values computed once for each key; emptied when full."""

    def __init__(self, value: Callable):
        super().__init__()
        self.value = value

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[key] = self.value(key)
        return found


class WordEncoder:
    """Arrow arrays of texts to lists of ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        # How byte-level models spell the lower-case letters of LATIN_WORD.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: spell(chr(code))[0][0] for code in range(0x250) if chr(code).islower()}
        self.pieces = Remembered(self.piece)
        self.by_word = b"".join(map(self.word, PROBE.split())) == self.whole(PROBE)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def piece(self, piece: str) -> bytes:
        """Lower-case letters go straight to the model, past the steps that would not change them."""
        if piece.isascii() and piece.isalpha():
            return array("I", [token.id for token in self.tokenize(piece)]).tobytes()
        if all(map(self.letters.__contains__, map(ord, piece))):
            return array("I", [token.id for token in self.tokenize(piece.translate(self.letters))]).tobytes()
        return self.whole(piece)

    def word(self, word: str) -> bytes:
        latin = LATIN_WORD.fullmatch(word)
        if not latin:
            return self.whole(word)
        letters = self.pieces[latin[1].lower()]
        return letters + self.pieces[latin[2]] if latin[2] else letters

    def encode(self, texts):
        """A list of ids for each text; each distinct word of ``texts`` is looked up once."""
        import pyarrow as pa
        import pyarrow.compute as pc

        if not self.by_word:
            return id_lists(list(map(self.whole, texts.to_pylist())))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = id_lists(list(map(self.word, words.dictionary.to_numpy(zero_copy_only=False)))).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)


def id_lists(ids: list[bytes]):
    """An Arrow list array of ids given as little-endian unsigned 32-bit integers."""
    import pyarrow as pa

    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype("i4")), pa.array(np.frombuffer(b"".join(ids), "<i4")))


# The encoder of this Python worker, by the digest of its definition; only the last one is kept.
_encoders: dict[str, WordEncoder] = {}


def encoded_texts(batches: Iterator, vocabulary: tuple, end_id: int) -> Iterator[tuple]:
    """(rows, ids, ends) of Arrow batches with a column ``text``, in slices of bounded size.

    ``ids`` holds the ids of all texts of the slice in a row, each closed by ``end_id``, also an
    empty or NULL one; text i has those from ``ends[i]`` up to ``ends[i + 1]``.
    """
    import pyarrow.compute as pc

    digest, definition = vocabulary
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = WordEncoder(definition.value)
    for batch in batches:
        sizes = pc.binary_length(batch.column("text").fill_null("")).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="i8") // SLICE_BYTES, prepend=-1))
        for at, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            rows = batch.slice(at, end - at)
            lists = _encoders[digest].encode(rows.column("text").fill_null(""))
            ends = lists.offsets.to_numpy()
            yield rows, np.insert(lists.values.to_numpy(), ends[1:], end_id), ends + np.arange(len(ends))


def texts_of(batches: Iterator) -> Iterator[tuple]:
    """(batch, texts) of Arrow batches with a column ``text``, in slices of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield part, part.column("text").to_pylist()


def text_slices(batches: Iterator) -> Iterator[tuple]:
    """(rows, texts) of Arrow batches with a column ``text``, in slices of bounded size; NULL texts are empty.

    Only a text that is longer by itself makes a larger slice.
    """
    import pyarrow.compute as pc

    for batch in batches:
        texts = batch.column("text").fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8")
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
        for at, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(at, end - at), texts.slice(at, end - at)
