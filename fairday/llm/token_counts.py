"""Token counts that follow edits.

A byte-pair tokenizer first cuts a text into pre-tokens and encodes each by itself, so a text's
count is the sum over its pre-tokens.  Here each document keeps those counts in the leaves of
a segment tree, whose root is the document's count.  An edit re-encodes only from a few
pre-tokens before it up to the first pre-token boundary after it where old and new text fall
into step again, and then updates the sums above the leaves it touched.  Trees can be stored as
columns and edited later.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

#: The pre-token pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Personal data that is masked: mail addresses, and telephone or card numbers.
PERSONAL = r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}|(?<![\w.])\+?\d(?:[ ().-]{0,2}\d){8,18}(?![\w])"
LEAF = 64
#: Pre-tokens before an edit that may depend on it: a contraction reaches back two, white space one more.
CONTEXT = 4
#: Characters after a pre-token that can tell where it ends.
REACH = 3
MEMO_ENTRIES = 500_000

_pretoken = regex.compile(PATTERN)


def token_counter(ranks_file: str) -> Callable[[str], int]:
    """Counts the tokens of one pre-token, remembering frequent ones."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    class Memo(dict):
        def __missing__(self, piece: str) -> int:
            n = len(encoding.encode_ordinary(piece))
            if len(self) < MEMO_ENTRIES and len(piece) < 64:
                self[piece] = n
            return n

    return Memo().__getitem__


class TokenTree:
    """One document's pre-tokens in leaves of about ``LEAF``, under a tree of (characters, tokens).

    A leaf keeps its own text, so an edit reads and writes only the leaves around it.  ``chars`` and
    ``tokens``, the length and token count of each pre-token, rebuild a stored tree without encoding.
    """

    def __init__(self, text: str, count: Callable[[str], int], chars: list[int] | None = None,
                 tokens: list[int] | None = None):
        self.count, self.encoded = count, 0
        if chars is None or tokens is None:
            pieces = _pretoken.findall(text)
            self.encoded = len(pieces)
            chars, tokens = list(map(len, pieces)), list(map(count, pieces))
        self.leaves = self._cut(text, chars, tokens, LEAF) or [("", [], [])]
        self._build()

    @staticmethod
    def _cut(text: str, chars: list[int], tokens: list[int], size: int) -> list[tuple[str, list[int], list[int]]]:
        leaves, at = [], 0
        for i in range(0, len(chars), size):
            own = chars[i:i + size]
            leaves.append((text[at:at + sum(own)], own, tokens[i:i + size]))
            at += sum(own)
        return leaves

    def _build(self) -> None:
        n = self.width = 1 << max(0, (len(self.leaves) - 1).bit_length())
        self.chars, self.tokens = [0] * (2 * n), [0] * (2 * n)
        for i, (text, _, tokens) in enumerate(self.leaves):
            self.chars[n + i], self.tokens[n + i] = len(text), sum(tokens)
        for i in range(n - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(leaf[0] for leaf in self.leaves)

    def pretokens(self) -> tuple[list[int], list[int]]:
        """Length and token count of every pre-token, as a stored tree keeps them."""
        return [n for leaf in self.leaves for n in leaf[1]], [n for leaf in self.leaves for n in leaf[2]]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end), and where it starts."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if at >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.width, start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replaces the characters from ``start`` to ``end`` with ``new``."""
        last = self._find(end)[0]
        first, base = self._find(start)
        # Back to a boundary that the edit cannot have moved.
        k = bisect_right(list(accumulate(self.leaves[first][1])), start - base) - CONTEXT
        while k < 0 and first:
            first -= 1
            base -= len(self.leaves[first][0])
            k += len(self.leaves[first][1])
        k = max(k, 0)
        held = self.leaves[first:last + 1]
        text = "".join(leaf[0] for leaf in held)
        chars, tokens = ([n for leaf in held for n in leaf[part]] for part in (1, 2))
        start, end, shift = start - base, end - base, len(new) - (end - start)
        text = text[:start] + new + text[end:]
        # Encode until a new pre-token ends on an old boundary after the edit.
        at = old_at = sum(chars[:k])
        i, more = k, 1
        new_chars, new_tokens = [], []
        while True:
            whole = last >= len(self.leaves) - 1
            if whole and at == len(text):
                i = len(chars)
                break
            m = _pretoken.match(text, at) if at < len(text) else None
            if not whole and (m is None or m.end() + REACH > len(text)):  # what follows may belong to it
                held = self.leaves[last + 1:last + 1 + more]
                text += "".join(leaf[0] for leaf in held)
                for leaf in held:
                    chars += leaf[1]
                    tokens += leaf[2]
                last, more = last + len(held), 2 * more
                continue
            new_chars.append(m.end() - at)
            new_tokens.append(self.count(m[0]))
            self.encoded += 1
            at = m.end()
            while i < len(chars) and (old_at < end or old_at + shift < at):
                old_at += chars[i]
                i += 1
            if old_at >= end and old_at + shift == at and at >= start + len(new):
                break
        self._put(first, last + 1, text, chars[:k] + new_chars + chars[i:], tokens[:k] + new_tokens + tokens[i:])

    def _put(self, first: int, last: int, text: str, chars: list[int], tokens: list[int]) -> None:
        """Lays pre-tokens out over the leaves from ``first`` to ``last``."""
        if len(chars) > 4 * LEAF * (last - first):  # a long insertion needs more leaves
            self.leaves[first:last] = self._cut(text, chars, tokens, LEAF)
            self._build()
            return
        own = self._cut(text, chars, tokens, -(-len(chars) // (last - first)) or 1)
        self.leaves[first:last] = own + [("", [], [])] * (last - first - len(own))
        touched = {self.width + i for i in range(first, last)}
        for i in touched:
            leaf = self.leaves[i - self.width]
            self.chars[i], self.tokens[i] = len(leaf[0]), sum(leaf[2])
        while touched := {i // 2 for i in touched if i > 1}:
            for i in touched:
                self._add_up(i)


def _counter(tokenizer_dir: str | None, vocabulary: str) -> Callable[[], Callable[[str], int]]:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)
    return lambda: token_counter(path)


def token_trees(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """``doc_id, text, n_tokens, chars, tokens``: counted documents, to be stored for later edits.

    ``chars`` and ``tokens`` hold the length and token count of each pre-token.  A null text is empty.
    """
    counter = _counter(tokenizer_dir, vocabulary)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter()
        for batch in batches:
            trees = [TokenTree(text or "", count) for text in batch["text"]]
            yield _stored(batch["doc_id"], trees).drop(columns="n_reencoded")

    return docs.select("doc_id", "text").mapInPandas(build, TREE_SCHEMA)


def edit_token_trees(trees: DataFrame, edits: DataFrame, tokenizer_dir: str | None = None,
                     vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Stored ``trees`` after ``edits`` (``doc_id, start, end, new``), with ``n_reencoded`` pre-tokens.

    Places are characters of the stored text.  A null ``new`` deletes; places beyond the text mean its
    end.  Where edits overlap, the one that starts first ends where the next one starts.  Of edits with
    one start the longest replaces its span, and the others insert before it.  Documents without edits
    stay as they are; edits without a document, or without a start and end, are ignored.
    """
    counter = _counter(tokenizer_dir, vocabulary)
    valid = edits.where("start >= 0 and end >= start")
    own = valid.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "new")), asc=False).alias("edits"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter()
        for batch in batches:
            done = []
            for text, chars, tokens, edits in zip(*(batch[c] for c in ("text", "chars", "tokens", "edits"))):
                tree, limit = TokenTree(text, count, list(chars), list(tokens)), len(text)
                for e in edits if edits is not None else ():
                    start = min(e["start"], limit)
                    tree.edit(start, max(start, min(e["end"], limit)), e["new"] or "")
                    limit = start
                done.append(tree)
            yield _stored(batch["doc_id"], done)

    return trees.select("doc_id", "text", "chars", "tokens").join(own, "doc_id", "left").mapInPandas(
        apply, TREE_SCHEMA + ", n_reencoded long")


TREE_SCHEMA = "doc_id long, text string, n_tokens long, chars array<int>, tokens array<int>"


def _stored(ids: pd.Series, trees: list[TokenTree]) -> pd.DataFrame:
    rows = [(tree.text, tree.total, *tree.pretokens(), tree.encoded) for tree in trees]
    out = pd.DataFrame(rows, columns=["text", "n_tokens", "chars", "tokens", "n_reencoded"])
    out.insert(0, "doc_id", ids.array)
    return out


def count_tokens_after_masking(docs: DataFrame, tokenizer_dir: str | None = None, pattern: str = PERSONAL,
                               mask: str = "[removed]", vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Token counts of every whole text, before and after personal data in it is masked.

    ``tokenizer_dir`` holds the vocabulary's rank file on every machine (default: the
    environment variable TOKENIZER_DIR).  Returns ``doc_id, n_tokens, n_edits, n_tokens_after,
    n_pretokens`` and ``n_reencoded``, the pre-tokens that the edits had encoded again.  A null
    or empty text has no tokens.  Repeated rows each get a row; other columns are ignored.
    """
    counter = _counter(tokenizer_dir, vocabulary)

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, personal = counter(), regex.compile(pattern)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tree = TokenTree(text or "", count)
                before, pieces = tree.total, tree.encoded
                spans = [m.span() for m in personal.finditer(text or "")]
                for start, end in reversed(spans):  # from the end, so that earlier places stay right
                    tree.edit(start, end, mask)
                rows.append((before, len(spans), tree.total, pieces, tree.encoded - pieces))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_edits", "n_tokens_after", "n_pretokens", "n_reencoded"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        recount, "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_pretokens long, n_reencoded long")
