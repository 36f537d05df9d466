"""A z-fast trie over strings represented by their prefix hashes.

See Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010. A compacted node covers the depth interval
(``top``, ``bottom``]. It is indexed by the hash of its *handle*: the prefix whose length is the 2-fattest number in
that interval. A string's exit node is found by a binary search that always probes the 2-fattest depth, so the
number of probes is logarithmic in the string's length, regardless of the depth of the trie.
"""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple

Path = Sequence[Hashable]
"""The hashes of a string's prefixes of length 1, 2, 3... Equal hashes are assumed to mean equal prefixes."""


class Node(NamedTuple):
    """A compacted node. ``owner`` is the first inserted path that reached its depth interval."""

    top: int
    bottom: int
    owner: Path


class ExitPoint(NamedTuple):
    """The ``depth`` of a string's longest prefix match, and the ``node`` that covers it (None at depth 0)."""

    node: Node | None
    depth: int


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (``low``, ``high``] with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    def __init__(self):
        self._by_handle: dict[Hashable, Node] = {}
        self._by_first_prefix: dict[Hashable, Node] = {}

    def locate(self, path: Path) -> ExitPoint:
        """Find the exit point of ``path`` using fat binary search, which ends at the exit node or its parent."""
        low, high, node = 0, len(path), None
        while low < high:
            probe_depth = two_fattest(low, high)
            if candidate := self._by_handle.get(path[probe_depth - 1]):
                low, node = candidate.bottom, candidate
            else:
                high = probe_depth - 1
        if low < len(path):
            node = self._by_first_prefix.get(path[low], node)
        if node is None:
            return ExitPoint(None, 0)
        depths = range(min(node.bottom, len(path)))
        return ExitPoint(
            node,
            bisect_left(depths, True, node.top, key=lambda i: path[i] != node.owner[i]),
        )

    def insert(self, path: Path) -> ExitPoint:
        """Split the exit node where ``path`` diverges or ends, and add any remaining suffix as a new leaf."""
        node, depth = exit_point = self.locate(path)
        if node and depth < node.bottom:
            self._file(node._replace(bottom=depth))
            self._file(node._replace(top=depth))
        if depth < len(path):
            self._file(Node(depth, len(path), path))
        return exit_point

    def _file(self, node: Node) -> None:
        self._by_handle[node.owner[two_fattest(node.top, node.bottom) - 1]] = node
        self._by_first_prefix[node.owner[node.top]] = node
