"""Deep-shallow sorting of strings, with the prefix that neighbours share.

Multikey quicksort orders the strings by their first bytes, a few at a time.  Strings that still
agree at a shallow depth go to a blind trie: it keeps only the depths at which strings part, finds
a string's place by looking at those bytes alone, and compares in full just once for each string.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SHALLOW = 24
STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the prefix that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


@dataclass(slots=True)
class Node:
    depth: int                                   # bytes shared by all strings below
    below: dict[int, Node] = field(default_factory=dict)   # by the next byte; -1 where the string ends
    items: list[int] = field(default_factory=list)         # of a leaf: equal strings

    def any_item(self) -> int:
        node = self
        while not node.items:
            node = next(iter(node.below.values()))
        return node.items[0]


def blind_trie(texts: list[bytes], items: list[int]) -> Node:
    """A trie of the strings ``texts[i]`` for each i in ``items``."""
    at = lambda s, d: s[d] if d < len(s) else -1
    root = Node(len(texts[items[0]]), items=[items[0]])
    for i in items[1:]:
        s, node = texts[i], root
        while node.below and (child := node.below.get(at(s, node.depth))):
            node = child
        other = texts[node.any_item()]
        shared = common_prefix(s, other)
        if shared == len(s) == len(other):
            node.items.append(i)
            continue
        above, node = None, root
        while node.below and node.depth < shared:
            above, node = node, node.below[at(s, node.depth)]
        leaf = Node(len(s), items=[i])
        if node.below and node.depth == shared:
            node.below[at(s, shared)] = leaf
            continue
        fork = Node(shared, {at(other, shared): node, at(s, shared): leaf})
        if above is None:
            root = fork
        else:
            above.below[at(s, above.depth)] = fork
    return root


def in_order(root: Node) -> list[int]:
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out += node.items
        stack += [node.below[b] for b in sorted(node.below, reverse=True)]
    return out


def sort_strings(texts: list[bytes]) -> list[int]:
    """Indices of the strings in byte order; equal strings stay in the order given."""
    out: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            out += items
        elif depth >= SHALLOW:
            out += in_order(blind_trie(texts, items))
        else:
            key = {i: texts[i][depth:depth + STEP] for i in items}
            pivot = key[items[len(items) // 2]]
            same = [i for i in items if key[i] == pivot]
            ended = len(pivot) < STEP  # then the equal strings are equal to their end
            stack.append(([i for i in items if key[i] > pivot], depth))
            if ended:
                stack += [([i], depth) for i in reversed(same)]
            else:
                stack.append((same, depth + STEP))
            stack.append(([i for i in items if key[i] < pivot], depth))
    return out
