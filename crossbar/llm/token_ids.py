"""Token ids of whole texts, with the ``tokenizers`` library.

Byte-level tokenizers first cut a text into words, which is most of their work, and then merge the bytes
of each word. Here batches of Latin-script texts are cut at once with numpy, and the library merges each
distinct word once. Texts with other characters, and texts that name a special token, go through the
library whole. Long texts are taken in windows, so that memory doesn't
grow with them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

#: Characters handled at once, and distinct words that a worker keeps.
WINDOW = 4_000_000
MOST_WORDS = 400_000

# Between two words given to the library; it stands for no character of a Latin text.
_MARK = "\ue000"
_LATIN = 0x250
_NOT_LATIN = re.compile(r"[\x1c-\x1f\u0250-\U0010ffff]")
_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
_BLANKS = "\t\n\v\f\r \x85\xa0"


def _class(char: str) -> int:
    return _BLANK if char in _BLANKS else {"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(char)[0], _OTHER)


_CLASSES = np.array([_class(chr(code)) for code in range(_LATIN)], "uint8")


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether each character of Latin texts, laid end to end, begins a word of a byte-level tokenizer.

    A word is a run of letters, of digits or of other visible characters, with the single space before
    it, or an English ending such as ``'ll``. Of several blanks before a word the last stands apart."""
    kind = _CLASSES[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[text_starts] = first[-1] = True
    blank = kind == _BLANK
    before = np.concatenate([[True], blank[:-1]])
    after = np.concatenate([blank[1:], [True]]) | first[1:]
    changed = np.concatenate([[True], kind[1:] != kind[:-1]])
    spaced = np.concatenate([[False], codes[:-1] == ord(" ")])
    starts = np.where(blank, ~before | ~after, changed & ~spaced) | first[:-1]
    # English endings start at an apostrophe that starts a word.
    at = np.flatnonzero(starts & (codes == ord("'")))
    padded = np.concatenate([codes, [0, 0, 0]])
    inside = np.concatenate([first, [True, True]])
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~inside[at + 1]
    long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
    long &= ~inside[at + 1] & ~inside[at + 2]
    starts[at[short | long] + 1] = False
    ends = np.concatenate([at[short] + 2, at[long] + 3])
    starts[ends[ends < len(codes)]] = True
    return starts


# A single space between visible characters starts a word in any case.
_CUT = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """Encodes texts to little-endian 32-bit ids, keeping the ids of words it has seen."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words_only = Tokenizer.from_file(path)
        self.words_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(_MARK), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Encode new words side by side and share out the ids by where their characters lie."""
        found = self.words_only.encode(_MARK.join(new), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        begins = np.fromiter((begin for begin, _ in found.offsets), "int64", len(ids))
        ends = np.searchsorted(begins, np.cumsum(np.fromiter(map(len, new), "int64", len(new)) + 1)).tolist()
        packed, low = ids.tobytes(), 0
        for word, end in zip(new, ends):
            self.words[word] = packed[4 * low : 4 * end]
            low = end

    def _encode_latin(self, texts: list[str]) -> list[bytes]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), "int64", len(texts)))])
        begins = np.flatnonzero(word_starts(codes, bounds[:-1][np.diff(bounds) > 0]))
        places = np.concatenate([[0], np.cumsum((codes >= 0x80).astype("int32") + 1, dtype="int32")])
        offsets = places[np.append(begins, len(codes))].astype("int32")
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(joined.encode()))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        if new := [word for word in distinct if word not in self.words]:
            self._learn(new)
        packed = [self.words[word] for word in distinct]
        ids = np.frombuffer(b"".join(packed), "<u4")
        sizes = np.fromiter(map(len, packed), "int64", len(packed)) // 4
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # The place of every id of every word: its word's first place, and on from there.
        out = ids[np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(begins, bounds)].tolist()
        return [out[low:high].tobytes() for low, high in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of texts of together about ``WINDOW`` characters."""
        latin = [not _NOT_LATIN.search(text) and not any(token in text for token in self.special) for text in texts]
        found = iter(self._encode_latin([text for text, known in zip(texts, latin) if known]) if any(latin) else ())
        whole = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return [next(found) if known else whole(text) for text, known in zip(texts, latin)]


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _windows(text: str) -> Iterator[str]:
    low = 0
    while len(text) - low > WINDOW and (cut := _CUT.search(text, low + WINDOW)):
        yield text[low : cut.start()]
        low = cut.start()
    yield text[low:]


def _encoded(texts: list[str], path: str) -> Iterator[bytes]:
    group, size = [], 0
    for text in texts:
        if size + len(text) > WINDOW and group:
            yield from encoder(path).encode(group)
            group, size = [], 0
        if len(text) > WINDOW:
            yield b"".join(encoder(path).encode([window])[0] for window in _windows(text))
        else:
            group.append(text)
            size += len(text)
    yield from encoder(path).encode(group)


def encode_batch(batch: pa.RecordBatch, path: str, end_id: int | None = 0) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids of a batch's first column with the token ids of its second, some rows at a time."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    for part in (batch.slice(low, 2000) for low in range(0, batch.num_rows, 2000)):
        texts = [text or "" for text in part.column(1).to_pylist()]
        yield part.column(0), [found + end for found in _encoded(texts, path)]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = 0) -> DataFrame:
    """``id_col`` and ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizer's file, known to every executor; no special
    tokens are added but ``end_id`` after each text. A null text counts as empty. Rows keep their order
    within a partition; repeated rows stay; other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in (part for batch in batches for part in encode_batch(batch, tokenizer, end_id)):
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {dict(docs.dtypes)[id_col]}, ids binary")
