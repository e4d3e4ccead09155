"""Counting word pieces without building them.

Greedy longest-match word pieces are counted in one pass over a word's bytes. The vocabulary is a trie. Each node
knows what greedy matching does when no edge fits: how many pieces it then closes, and at which node the bytes that
are left over stand. Following such a failure link replaces going back in the word, so each word takes linear time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cadenza.llm.arrow_text import append_columns, split_words
from cadenza.llm.tokens import _byte_letters, read_tokenizer


def vocabulary_pieces(spec: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary that are white-space free, or a space and such a string.
    All single bytes are among them, so that any word can be matched."""
    byte_of_letter = {letter: b for b, letter in _byte_letters().items()} | {"Ċ": 10}
    pieces = {bytes(byte_of_letter[c] for c in token) for token in json.loads(spec)["model"]["vocab"] if all(c in byte_of_letter for c in token)}
    return sorted({p for p in pieces if p and not p.lstrip(b" ").split() == []} | {bytes([b]) for b in range(256)})


@dataclass(frozen=True)
class PieceTrie:
    """``edges`` are sorted: node times 256 plus byte; ``target`` is the node that each leads to."""

    edges: np.ndarray
    target: np.ndarray
    fail: np.ndarray
    popped: np.ndarray


def build_trie(pieces: list[bytes]) -> PieceTrie:
    """``pieces`` must hold every single byte."""
    edges: list[dict[int, int]] = [{}]
    is_piece, parent = [False], [(0, 0)]
    for piece in pieces:
        node = 0
        for b in piece:
            if b not in edges[node]:
                edges[node][b] = len(edges)
                edges.append({})
                is_piece.append(False)
                parent.append((node, b))
            node = edges[node][b]
        is_piece[node] = True
    n = len(edges)
    fail, popped = [-1] * n, [0] * n
    order = [0]
    for node in order:
        order.extend(edges[node].values())
    for node in order[1:]:
        if is_piece[node]:
            fail[node], popped[node] = 0, 1
            continue
        # The parent's longest piece is closed; what is left over is followed by this node's byte.
        up, b = parent[node]
        at, count = fail[up], popped[up]
        while b not in edges[at]:
            count += popped[at]
            at = fail[at]
        fail[node], popped[node] = edges[at][b], count
    rows = sorted((node * 256 + b, child) for node, own in enumerate(edges) for b, child in own.items())
    keys, target = np.array(rows, np.int64).T
    return PieceTrie(keys.astype(np.int32), target.astype(np.int32), np.array(fail, np.int32), np.array(popped, np.int32))


def _follow(trie: PieceTrie, node: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the edges of nodes for bytes are, and whether there are such edges."""
    wanted = node * np.int32(256) + byte
    at = np.minimum(np.searchsorted(trie.edges, wanted), len(trie.edges) - 1)
    return at, trie.edges[at] == wanted


def count_pieces(words: pa.Array, trie: PieceTrie) -> np.ndarray:
    """How many pieces greedy longest matching cuts each word into; all words advance together, byte by byte."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    begins, longest = begins[order], -sizes[order]
    node, count = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
    for i in range(int(sizes.max()) if len(sizes) else 0):
        active = int(np.searchsorted(longest, -i))
        byte = data[begins[:active] + i].astype(np.int32)
        at, fits = _follow(trie, node[:active], byte)
        stuck = np.flatnonzero(~fits)
        while len(stuck):
            count[stuck] += trie.popped[node[stuck]]
            node[stuck] = trie.fail[node[stuck]]
            at[stuck], fits = _follow(trie, node[stuck], byte[stuck])
            stuck = stuck[~fits]
        node[:active] = trie.target[at]
    while (left := np.flatnonzero(node)).size:
        count[left] += trie.popped[node[left]]
        node[left] = trie.fail[node[left]]
    out = np.empty(len(words), np.int64)
    out[order] = count
    return out


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``: words between ASCII white space, and the word pieces that greedy
    longest matching makes of a space and each word. Null and empty texts have none. Every word of a text counts."""
    trie = docs.sparkSession.sparkContext.broadcast(build_trie(vocabulary_pieces(read_tokenizer(tokenizer))))
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        pieces = count_pieces(pc.binary_join_element_wise(pa.scalar(""), words.unique, pa.scalar(" ")), trie.value)
        before = np.concatenate([[0], np.cumsum(pieces[words.codes])])
        return [pa.array(np.diff(words.starts)), pa.array(np.diff(before[words.starts]))]

    return append_columns(docs, text_col, fields, lambda: count, keep)
