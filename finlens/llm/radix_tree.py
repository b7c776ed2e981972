"""An adaptive radix tree: a byte-wise search tree whose nodes grow with their number of children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node:
    """One branching point: the bytes that all keys below share after the last branch, and what ends here.

    Up to 16 children stand in a sorted list beside their bytes (room for 4,
    then 16); up to 48 are found through an index of all byte values; more
    are held in one slot for each byte value.
    """

    __slots__ = ("shared", "value", "branches", "children", "used")

    def __init__(self, shared: bytes = b"", value: object = None):
        self.shared, self.value = shared, value
        self.branches: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.used = 0

    def child(self, byte: int) -> Node | None:
        if self.branches is None:
            return self.children[byte]
        if self.used > 16:
            slot = self.branches[byte]
            return self.children[slot - 1] if slot else None
        at = bisect_left(self.branches, byte)
        return self.children[at] if at < self.used and self.branches[at] == byte else None

    def set_child(self, byte: int, node: Node) -> None:
        """Adds a child, or replaces the one at ``byte``; a full layout is exchanged for the next larger one."""
        present = self.child(byte) is not None
        if not present and self.used == 16:
            index = bytearray(256)
            for slot, branch in enumerate(self.branches, 1):
                index[branch] = slot
            self.branches = index
        elif not present and self.used == 48:
            self.children = [self.children[slot - 1] if slot else None for slot in self.branches]
            self.branches = None
        self.used += not present
        if self.branches is None:
            self.children[byte] = node
        elif self.used > 16:
            if present:
                self.children[self.branches[byte] - 1] = node
            else:
                self.children.append(node)
                self.branches[byte] = len(self.children)
        else:
            at = bisect_left(self.branches, byte)
            if present:
                self.children[at] = node
            else:
                self.branches.insert(at, byte)
                self.children.insert(at, node)

    def items(self) -> Iterator[tuple[int, Node]]:
        """Children by ascending byte."""
        if self.branches is not None and self.used <= 16:
            yield from zip(self.branches, self.children, strict=True)
        else:
            for byte in range(256):
                node = self.child(byte)
                if node is not None:
                    yield byte, node


def insert(root: Node, key: bytes, value: object) -> None:
    """Adds a key; one key may begin another. The same key again replaces its value."""
    node, at = root, 0
    while True:
        shared = node.shared
        if not key.startswith(shared, at):
            rest = key[at : at + len(shared)]
            same = next((i for i, (a, b) in enumerate(zip(shared, rest)) if a != b), len(rest))
            lower = Node(shared[same + 1 :], node.value)
            lower.branches, lower.children, lower.used = node.branches, node.children, node.used
            node.shared, node.value = shared[:same], None
            node.branches, node.children, node.used = bytearray(), [], 0
            node.set_child(shared[same], lower)
        at += len(node.shared)
        if at == len(key):
            node.value = value
            return
        following = node.child(key[at])
        if following is None:
            node.set_child(key[at], Node(key[at + 1 :], value))
            return
        node, at = following, at + 1
