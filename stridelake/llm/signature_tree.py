"""Similarity self-join of the token sets within one task, using dual-tree traversal of a signature tree."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stridelake.llm import batches

SIGNATURE_BITS = 1 << 16


@dataclass
class Node:
    """A tree node that summarizes all sets in its subtree.

    ``member`` is the index of a leaf's set, or of the first set under an internal node.

    Only tokens that occur in at least two of the tree's sets get a bit in ``signature``. Each set in the subtree has
    at most ``most_shared`` such tokens, of which at most ``most_hidden`` collide with a bit already set by another
    of its tokens.
    """

    member: int
    signature: int
    smallest: int
    largest: int
    most_shared: int
    most_hidden: int
    children: tuple["Node", ...] = ()
    height: int = 0
    is_united: bool = False


def build_tree(sets: Sequence[np.ndarray]) -> Node:
    """Build a balanced binary tree with one leaf per set, ordered by size. The sets must not be empty."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_to_bit = np.where(
        token_counts > 1, np.cumsum(token_counts > 1) % SIGNATURE_BITS, -1
    )
    level = []
    for member, (start, end) in enumerate(
        pairwise(batches.sizes_to_bounds([len(tokens) for tokens in sets]).tolist())
    ):
        bits = token_to_bit[token_ids[start:end]]
        bits = bits[bits >= 0]
        signature = int.from_bytes(
            np.packbits(np.bincount(bits) > 0, bitorder="little").tobytes(), "little"
        )
        level.append(
            Node(
                member,
                signature,
                end - start,
                end - start,
                len(bits),
                len(bits) - signature.bit_count(),
            )
        )
    level.sort(key=lambda leaf: (leaf.smallest, leaf.signature))
    while len(level) > 1:
        level = [
            *map(_merge_nodes, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def may_be_similar(left: Node, right: Node, percent: int) -> bool:
    """Return whether the upper bound on Jaccard similarity between sets in the two subtrees reaches `percent`."""
    if 100 * min(left.largest, right.largest) < percent * max(
        left.smallest, right.smallest
    ):
        return False
    common_bits = (left.signature & right.signature).bit_count() + min(
        left.most_hidden, right.most_hidden
    )
    overlap = min(common_bits, left.most_shared, right.most_shared)
    return 100 * overlap >= percent * (
        max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    percent: int,
    skip: Callable[[Node, Node], bool] = lambda left, right: False,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both indices, the intersection size and the union size of each pair with Jaccard >= `percent`."""
    root = build_tree(sets)
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        if (
            (left is right and not left.children)
            or skip(left, right)
            or not may_be_similar(left, right, percent)
        ):
            continue
        if left is right:
            first, second = left.children
            stack += [(first, second), (second, second), (first, first)]
        elif left.children or right.children:
            taller, other = (
                (left, right) if left.height >= right.height else (right, left)
            )
            stack += [(child, other) for child in taller.children]
        else:
            overlap = len(
                np.intersect1d(
                    sets[left.member], sets[right.member], assume_unique=True
                )
            )
            union = left.smallest + right.smallest - overlap
            if 100 * overlap >= percent * union:
                yield left.member, right.member, overlap, union


def find_spanning_links(
    sets: Sequence[np.ndarray], labels: Sequence[int], percent: int
) -> list[tuple[int, int]]:
    """Cluster the labels of similar sets with union-find and return ``(label, root)`` for each non-root label.

    The root is the smallest label in its connected component. Sets with the same label are already connected.
    Node pairs whose sets are all in one component are skipped, so a cluster of near-duplicates takes linear time.
    """
    parents = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    def is_connected(node: Node) -> bool:
        node.is_united = (
            node.is_united or not node.children or in_same_component(*node.children)
        )
        return node.is_united

    def in_same_component(left: Node, right: Node) -> bool:
        return (
            find_root(labels[left.member]) == find_root(labels[right.member])
            and is_connected(left)
            and is_connected(right)
        )

    for left, right, _, _ in find_similar_pairs(sets, percent, skip=in_same_component):
        min_root, max_root = sorted((find_root(labels[left]), find_root(labels[right])))
        parents[max_root] = min_root
    return [(label, find_root(label)) for label in parents if find_root(label) != label]


def _merge_nodes(left: Node, right: Node) -> Node:
    return Node(
        left.member,
        left.signature | right.signature,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_shared, right.most_shared),
        max(left.most_hidden, right.most_hidden),
        (left, right),
        max(left.height, right.height) + 1,
    )
