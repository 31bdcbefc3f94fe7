"""Token ids of whole texts, by a tokenizer that splits at white space."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlens.llm.workers import kept

#: Words after which a worker starts a new memory. It keeps the last one beside it, from which words in use move over, so
#: frequent words stay and memory is bounded on any corpus.
REMEMBERED = 350_000
#: Words that the tokenizer gets at once; its own records of a token are many times larger than the token.
AT_ONCE = 8_000
#: Bytes of text that are encoded together, unless a single text is longer.
PORTION = 2_000_000
#: Letters that stay single letters in any normal form and case, and ASCII marks after them. The tokenizer parts the two.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTERS_AND_MARKS = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts as the tokenizer does, but each distinct word once.

    White space separates tokens for such a tokenizer, so a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        normal, parts = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        letters = [c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)]
        #: What the tokenizer's model gets for each letter.
        self._letters = {ord(c): parts.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in letters}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The encoder of this worker process; later tasks profit from the words of earlier ones."""
        return kept((cls, definition), lambda: cls(definition))

    def _learn(self, words: list[str]) -> None:
        """By the whole tokenizer."""
        text = "\n".join(words)
        found = self._tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = np.searchsorted(starts, begins) * 4
        data = ids.tobytes()
        self._known.update((w, data[a:b]) for w, a, b in zip(words, cuts.tolist(), cuts[1:].tolist()))

    def _learn_letters(self, found: list[re.Match[str]]) -> None:
        """Letters need the tokenizer's model only; the marks after them are known."""
        tokenize, letters, known = self._tokenizer.model.tokenize, self._letters, self._known
        ids: list[int] = []
        cuts = [0]
        for m in found:
            ids += [t.id for t in tokenize(m[1].translate(letters))]
            cuts.append(len(ids) * 4)
        data = np.array(ids, np.uint32).tobytes()
        known.update((m[0], data[a:b] + known[m[2]]) for m, a, b in zip(found, cuts, cuts[1:]))

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self._known) > REMEMBERED:
            self._known, self._before = {}, self._known
        known, before = self._known, self._before
        known[""] = b""
        simple, others = [], set()
        for w in words:
            if w in known:
                continue
            if w in before:
                known[w] = before[w]
            elif m := LETTERS_AND_MARKS.fullmatch(w):
                simple.append(m)
                others.add(m[2])
            else:
                others.add(w)
        new = sorted(others.difference(known))
        for i in range(0, len(new), AT_ONCE):
            self._learn(new[i:i + AT_ONCE])
        for i in range(0, len(simple), AT_ONCE):
            self._learn_letters(simple[i:i + AT_ONCE])
        return [known[w] for w in words]

    def encode(self, texts: pa.Array | list[str | None], end_id: int) -> list[np.ndarray]:
        """For each text (None: empty) its ids and ``end_id``, as unsigned 32-bit integers."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        # In portions, so that long texts don't add up in memory.
        cuts = [0, *(np.flatnonzero(np.diff(ends // PORTION)) + 1).tolist(), len(texts)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            split = pc.ascii_split_whitespace(texts.slice(a, b - a))
            words = split.flatten().dictionary_encode()
            ids = pa.array(self._ids(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
            _, places, data = ids.buffers()
            at = np.frombuffer(places, np.int64)[split.offsets.to_numpy()] // 4
            all_ids = np.frombuffer(data or b"", np.uint32, at[-1])
            out += [np.append(all_ids[i:j], np.uint32(end_id)) for i, j in zip(at.tolist(), at[1:].tolist())]
        return out


def portions(texts: list[str | None], chars: int = 2_000_000) -> list[list[str | None]]:
    """The texts in order, in groups of about ``chars`` characters, so that long texts don't add up in memory."""
    groups: list[list[str | None]] = [[]]
    size = 0
    for t in texts:
        if size > chars:
            groups.append([])
            size = 0
        groups[-1].append(t)
        size += len(t or "")
    return groups
