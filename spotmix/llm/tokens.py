"""Token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import os
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from spotmix.llm.corpus import per_process

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GAPS = re.compile(r"(\s*)(\S+)")
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # definitions differ on whether these are white space
_START = "\x1c"
# White space other than single spaces and line ends between words.
_RAGGED = (r"[\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
           r"|[ \n][ \n]|^[ \n]|[ \n]$")
_TAILS = ".,;:!?|*#$%&-()[]{}/\\<>=+\""  # punctuation that ends words; no apostrophe


def tokenizer_text(path: str | None, name: str) -> str:
    """The tokenizer definition at ``path``, or the file ``name`` in the folder
    that TOKENIZER_DIR names. It is read once by the caller and sent to the
    workers, so they need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if
    printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder(dict):
    """Encodes texts with a byte-level BPE definition of ``tokenizers``.

    Such tokenizers cut a text into runs of letters, digits, other characters
    and white space before they merge. A space before a word belongs to that
    word or is dropped; the white space before it is a piece of its own. So
    words are encoded one by one and the first ``keep`` distinct ones are
    remembered. Whatever is not a plain word with plain punctuation is encoded
    by the tokenizer as it is. Strings of special tokens inside a text are
    ordinary text.
    """

    def __init__(self, definition: str, keep: int = 350_000):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge, self.normalizer = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str("AZ") == "az"
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.letters, self.cores, self.tails, self.starts, self.room = _byte_letters(), {}, {}, {}, keep

    def plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _core(self, core: str) -> bytes:
        """The ids of a space and a run of letters."""
        ids = self.cores.get(core)
        if ids is None:
            if not self.normalizer:
                word = core
            elif max(core) < "\u0100":  # already composed, and lower-cased letter by letter
                word = core.lower() if self.lowers else core
            else:
                word = self.normalizer.normalize_str(core)
            if not word.isalpha():
                return self.plain(" " + core)
            if not word.isascii():
                word = "".join([self.letters[b] for b in word.encode()])
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(self.space + word)])
            if len(self.cores) < 200_000:
                self.cores[core] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if word[:1] in (_START, "\n"):
            return (self._start("\n") if word[0] == "\n" else b"") + (self._start(word[1:]) if word[1:] else b"")
        core = word.rstrip(_TAILS)
        if core.isalpha():
            ids, tail = self._core(core), word[len(core):]
            if tail:
                end = self.tails.get(tail)
                if end is None:
                    end = self.plain(tail)
                    if len(self.tails) < 10_000 and len(tail) < 20:
                        self.tails[tail] = end
                ids += end
        else:
            ids = self.plain(" " + word)
        if self.room:
            self.room -= 1
            self[word] = ids
        return ids

    def _start(self, word: str) -> bytes:
        """The ids of white space, or of a word that no space precedes."""
        ids = self.starts.get(word)
        if ids is None:
            ids = self.plain(word)
            if len(self.starts) < 100_000 and len(word) < 40:
                self.starts[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(c in text for c in _SEPARATORS):
            return self.plain(text)
        out, end = [], 0
        for match in _GAPS.finditer(text):
            gap, word = match.groups()
            end = match.end()
            if len(gap) > 1:
                out.append(self._start(gap[:-1]))
            if gap[-1:] == " ":
                out.append(self[word])
            else:
                out.append((self._start(gap[-1]) if gap else b"") + self._start(word))
        return b"".join(out) + (self._start(text[end:]) if end < len(text) else b"")

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where each text begins
        in it (with the end of the last). Texts whose words are parted by
        single spaces and line ends are cut and counted by Arrow, so that only
        distinct words are looked up; the others go through :meth:`encode`."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ragged = pc.match_substring_regex(texts, _RAGGED).to_numpy(zero_copy_only=False)
        even = pc.if_else(pa.array(ragged), pa.scalar("", pa.large_string()), texts)
        # A word that no space precedes keeps its line end or the text's start.
        words = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise(
            pa.scalar(_START, pa.large_string()), even, pa.scalar("", pa.large_string())), "\n", " \n"), " ")
        coded = words.flatten().dictionary_encode()
        known = [self[w] for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        values, codes = np.frombuffer(b"".join(known), "<u4"), coded.indices.to_numpy()
        begins, ends = (np.cumsum(sizes) - sizes)[codes], np.cumsum(sizes[codes])
        ids = values[np.repeat(begins - ends + sizes[codes], sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        bounds = np.concatenate([[0], ends])[offsets]
        if ragged.any():
            parts = [np.frombuffer(self.encode(texts[i].as_py()), "<u4") if r else ids[bounds[i]:bounds[i + 1]]
                     for i, r in enumerate(ragged)]
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, bounds


def encoder(definition: str) -> Encoder:
    """This process's encoder of ``definition``: tasks that share a worker
    process share the words it remembers."""
    return per_process(f"encode {hash(definition)}", "encoder", lambda: Encoder(definition))
