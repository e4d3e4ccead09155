"""Byte-pair token ids of whole batches of text.

Words repeat, so each task runs the tokenizer over words it has not met lately and copies the ids of the others.
The ids are those of encoding each whole text: texts in which a space lies between two other white-space
characters, where a word's ids could depend on its neighbours, are encoded whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a byte-level tokenizer; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _merges_without_cache(spec: str) -> models.BPE:
    """The tokenizer's merges without its word cache, which only costs time for words that are new each time."""
    model = json.loads(spec)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)


def _tokenizer(model: models.BPE, split: pre_tokenizers.PreTokenizer) -> Tokenizer:
    found = Tokenizer(model)
    found.pre_tokenizer = split
    return found


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte; a line feed stays as it is."""
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(other)} | {10: "\n"}


class TokenEncoder:
    """Encodes arrays of texts; keeps the ids of at most ``max_words`` words, the latest used first."""

    def __init__(self, spec: str, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(spec)
        self.whole.encode_special_tokens = True
        self.whole.model = model = _merges_without_cache(spec)
        self.words = _tokenizer(model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True))
        self.letters = _tokenizer(model, pre_tokenizers.CharDelimiterSplit("\n"))
        self.letter_of_byte = _byte_letters()
        self.tokens = [self.whole.id_to_token(i) or "" for i in range(self.whole.get_vocab_size())]
        self.starts_word = np.array([t.startswith("Ġ") for t in self.tokens])
        self.max_words = max_words
        self.keys = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.int64)
        self.clock = 0

    def _encode_each(self, strings: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in (tokenizer or self.words).encode_batch_fast(strings, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings. A space and letters make one word to the tokenizer: such strings are joined in lines,
        and their ids cut where a token begins with a space."""
        lettered = pc.match_substring_regex(keys, r"^ \pL+$")
        together, alone = keys.filter(lettered).to_pylist(), keys.filter(pc.invert(lettered)).to_pylist()
        lines = ["\n".join(together[i:i + 200]).encode().decode("latin-1").translate(self.letter_of_byte)
                 for i in range(0, len(together), 200)]
        ids, _ = self._encode_each(lines, self.letters)
        begins = np.flatnonzero(self.starts_word[ids])
        lengths = np.diff(np.append(begins, len(ids)))
        other_ids, other_lengths = self._encode_each(alone)
        order = np.empty(len(keys), np.int64)
        order[lettered.to_numpy(zero_copy_only=False)] = np.arange(len(together))
        order[~lettered.to_numpy(zero_copy_only=False)] = np.arange(len(together), len(keys))
        lengths = np.concatenate([lengths, other_lengths])
        return gather(np.concatenate([ids, other_ids]), np.cumsum(lengths) - lengths, lengths, order)

    def _lookup(self, keys: pa.Array) -> np.ndarray:
        """Places of strings among the kept ones, after adding those that are missing."""
        self.clock += 1
        place = pc.index_in(keys, value_set=self.keys)
        missing = keys.filter(pc.is_null(place))
        if len(missing):
            if len(self.keys) + len(missing) > self.max_words:
                self._forget(np.unique(pc.drop_null(place).to_numpy()))
            ids, lengths = self._encode_words(missing)
            self.keys = pa.concat_arrays([self.keys, missing])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.used = np.concatenate([self.used, np.zeros(len(missing), np.int64)])
            place = pc.index_in(keys, value_set=self.keys)
        place = place.to_numpy()
        self.used[place] = self.clock
        return place

    def _forget(self, needed: np.ndarray) -> None:
        """Drops the words that were used longest ago, but none that the current batch needs."""
        self.used[needed] = self.clock
        recent = np.argsort(-self.used, kind="stable")[: max(len(needed), self.max_words // 2)]
        recent.sort()
        starts = np.cumsum(self.lengths) - self.lengths
        self.ids, self.lengths = gather(self.ids, starts, self.lengths, recent)
        self.keys, self.used = self.keys.take(pa.array(recent)), self.used[recent]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids; null counts as empty. ``end_id`` closes each text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        n = len(texts)
        pieces = pc.split_pattern(texts, " ")
        starts = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        codes, unique = coded.indices.to_numpy(), coded.dictionary
        # A text is encoded whole if one of its spaces has white space, or nothing, on both sides.
        spaced = np.flatnonzero(pc.match_substring_regex(unique, f"{SPACE}|^$"))
        opens, closes = np.zeros((2, len(unique)), bool)
        opens[spaced] = pc.match_substring_regex(unique.take(pa.array(spaced)), f"^({SPACE}|$)")
        closes[spaced] = pc.match_substring_regex(unique.take(pa.array(spaced)), f"({SPACE}|^)$")
        between = np.append(closes[codes[:-1]] & opens[codes[1:]], False)
        between[starts[1:] - 1] = False
        whole = np.add.reduceat(between, starts[:-1], dtype=np.int64) > 0 if n else np.zeros(0, bool)

        # Words seen with and without a closing mark share one entry.
        bare = pc.ascii_rtrim(unique, characters=string.punctuation)
        marked = pc.and_(pc.less(pc.binary_length(bare), pc.binary_length(unique)), pc.match_substring_regex(bare, r"[\pL\pN]$"))
        marks = pc.extract_regex(unique.filter(marked), r"(?P<mark>[[:punct:]]+)$").field("mark").dictionary_encode()
        stems = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.if_else(marked, bare, unique), pa.scalar(" ", pa.large_string()))
        stem_set = stems.dictionary_encode()
        places = self._lookup(pa.concat_arrays([stem_set.dictionary, marks.dictionary.cast(pa.large_string())]))
        stem = places[: len(stem_set.dictionary)][stem_set.indices.to_numpy()]

        # Runs of ids: the kept words, then an empty run, the closing id, each text's first word, and whole texts.
        first_ids, first_lengths = self._encode_each(pc.if_else(pa.array(whole), "", pieces.flatten().take(pa.array(starts[:-1]))).to_pylist())
        whole_ids, whole_lengths = self._encode_each(texts.filter(pa.array(whole)).to_pylist(), self.whole)
        closing = np.array([] if end_id is None else [end_id], np.uint32)
        pool = np.concatenate([self.ids, closing, first_ids, whole_ids])
        lengths = np.concatenate([self.lengths, [0, len(closing)], first_lengths, whole_lengths])
        k = len(self.lengths)
        mark = np.full(len(unique), k)
        mark[marked.to_numpy(zero_copy_only=False)] = places[len(stem_set.dictionary):][marks.indices.to_numpy()]

        runs = np.empty((len(codes), 2), np.int64)
        runs[:, 0], runs[:, 1] = stem[codes], mark[codes]
        if whole.any():
            runs[np.repeat(whole, np.diff(starts))] = k
        runs[starts[:-1], 0] = k + 2 + np.arange(n)
        runs[starts[:-1], 1] = k
        runs[starts[:-1][whole], 0] = k + 2 + n + np.arange(int(whole.sum()))
        runs = np.insert(runs.ravel(), 2 * starts[1:], k + 1)
        ids, run_lengths = gather(pool, np.cumsum(lengths) - lengths, lengths, runs)
        ends = np.cumsum(run_lengths)[2 * starts[1:] + np.arange(n)] if n else np.zeros(0, np.int64)
        return ids, np.concatenate([[0], ends]).astype(np.int64)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the runs ``values[starts[r]:starts[r] + lengths[r]]`` for each r, and returns their lengths."""
    picked = lengths[runs]
    ends = np.cumsum(picked)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, len(values)) < 2**31 else np.int64
    place = np.arange(total, dtype=kind)
    place += np.repeat((starts[runs] - ends + picked).astype(kind), picked)
    return values[place], picked


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> TokenEncoder:
    """One encoder for each Python worker, so that its words are kept from task to task."""
    return TokenEncoder(spec)
