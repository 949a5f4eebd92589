"""Linking similar sets of one neighbourhood through a prefix tree."""

from __future__ import annotations

import numpy as np


class _Node:
    """A run of tokens, shared by all sets below; ``member`` is one of those sets.

    ``mixed`` says whether the sets below belong to more than one class;
    ``shortest`` is their smallest size, ``most`` their largest token count."""

    __slots__ = ("tokens", "depth", "children", "ends", "member", "mixed", "shortest", "most")

    def __init__(self, tokens: np.ndarray, depth: int, member: int):
        self.tokens, self.depth, self.member = tokens, depth, member
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []
        self.mixed, self.shortest, self.most = False, 1 << 62, 0


def link_similar(sets: list[np.ndarray], sizes: list[int], percent: int) -> list[int]:
    """The class of each set: the smallest number of a set reachable by links.

    Two sets link when ``100 * common >= percent * union``. ``sets`` hold
    distinct tokens in ascending order; ``sizes`` count further members that
    no other set has. Sets are probed and inserted one by one. The tokens of a
    shared prefix are compared once for all sets below it. A subtree is left
    out when the tokens that remain cannot lift the overlap far enough, or
    when all its sets are in the probing set's class already."""
    leader = list(range(len(sets)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    tokens, number = np.unique(np.concatenate(sets), return_inverse=True) if sets else (np.zeros(0, np.int64), None)
    bounds = np.cumsum([0, *map(len, sets)])
    marked = np.zeros(len(tokens), bool)
    root = _Node(tokens[:0], 0, 0)
    for i, size in enumerate(sizes):
        own = number[bounds[i]:bounds[i + 1]]
        marked[own] = True
        stack = [(child, 0) for child in root.children.values()]
        while stack:
            node, common = stack.pop()
            if not node.mixed and find(node.member) == find(i):
                continue
            needed = percent * (size + node.shortest)
            if (100 + percent) * (common + min(len(own), node.most - node.depth + len(node.tokens))) < needed:
                continue
            common += int(np.count_nonzero(marked[node.tokens]))
            remaining = len(own) - int(np.searchsorted(own, node.tokens[-1], "right"))
            for other in node.ends:
                if (100 + percent) * common >= percent * (size + sizes[other]):
                    a, b = find(i), find(other)
                    leader[max(a, b)] = min(a, b)
            if (100 + percent) * (common + min(remaining, node.most - node.depth)) >= needed:
                stack += [(child, common) for child in node.children.values()]
        marked[own] = False
        if len(own):
            _insert(root, own, i, size, find)
    return [find(i) for i in range(len(sets))]


def _insert(root: _Node, own: np.ndarray, i: int, size: int, find) -> None:
    node, at = root, 0
    while at < len(own):
        child = node.children.get(int(own[at]))
        if child is None:
            child = node.children[int(own[at])] = _Node(own[at:], len(own), i)
        rest = own[at:at + len(child.tokens)]
        differs = np.flatnonzero(child.tokens[:len(rest)] != rest)
        shared = int(differs[0]) if len(differs) else len(rest)
        if shared < len(child.tokens):
            upper = _Node(child.tokens[:shared], at + shared, child.member)
            upper.mixed, upper.shortest, upper.most = child.mixed, child.shortest, child.most
            child.tokens = child.tokens[shared:]
            upper.children[int(child.tokens[0])] = child
            node.children[int(own[at])] = child = upper
        child.mixed = child.mixed or find(child.member) != find(i)
        child.shortest, child.most = min(child.shortest, size), max(child.most, len(own))
        node, at = child, at + shared
    node.ends.append(i)
