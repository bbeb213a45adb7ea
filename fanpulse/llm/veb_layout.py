"""A bounded subtree of a Merkle tree, stored in the cache-oblivious van Emde Boas layout.

The subtree is split at half its height. The top half is stored first, followed by the bottom subtrees from left to
right, and each part is laid out recursively. A leaf-to-root path then touches few cache lines or pages, regardless of
their size, and a node's address is computed from its depth and index without pointers.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_BYTES, HEX_CHARS = 32, 64

# One level of a Merkle proof: the left and right sibling digests, each side concatenated into a hex string.
Step = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """A complete tree with ``height`` levels below the root, in which only the first ``n_leaves`` leaves exist."""

    arity: int
    height: int
    n_leaves: int

    def addresses(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return the storage addresses of the nodes at ``depth`` with the given left-to-right indices."""
        levels = self.height + 1
        addresses = np.zeros_like(indices)
        while levels > 1:
            top_levels = levels // 2
            if depth < top_levels:
                levels = top_levels
            else:
                levels = levels - top_levels
                depth = depth - top_levels
                subtrees, indices = np.divmod(indices, self.arity**depth)
                addresses += self._n_nodes(top_levels) + subtrees * self._n_nodes(
                    levels
                )
        return addresses

    def build(self, leaves: bytes) -> bytes:
        """Build the tree from concatenated leaf digests. Each parent is the SHA-256 of its children's hex digests."""
        nodes = np.zeros((self._n_nodes(self.height + 1), DIGEST_BYTES), np.uint8)
        nodes[self.addresses(self.height, np.arange(self.n_leaves))] = self._view(
            leaves
        )
        for depth in reversed(range(self.height)):
            parents = np.arange(self._width(depth))
            digests = (
                sha256(children_hex.encode()).digest()
                for children_hex in self._children(nodes, depth, parents)
            )
            nodes[self.addresses(depth, parents)] = self._view(b"".join(digests))
        # The last leaf has the highest address in use.
        return nodes[
            : self.addresses(self.height, np.array(self.n_leaves - 1)) + 1
        ].tobytes()

    def leaves(self, tree_bytes: bytes, leaf_indices: np.ndarray) -> list[str]:
        return [
            digest.tobytes().hex()
            for digest in self._view(tree_bytes)[
                self.addresses(self.height, leaf_indices)
            ]
        ]

    def proofs(self, tree_bytes: bytes, leaf_indices: np.ndarray) -> list[list[Step]]:
        """Return each given leaf's Merkle proof: its siblings at each level up to the root. No other node is read."""
        nodes = self._view(tree_bytes)
        proofs = [[] for _ in leaf_indices]
        for depth in reversed(range(self.height)):
            path_nodes, inverse = np.unique(
                leaf_indices // self.arity ** (self.height - depth - 1),
                return_inverse=True,
            )
            parents, child_positions = np.divmod(path_nodes, self.arity)
            sibling_groups = zip(
                self._children(nodes, depth, parents),
                (child_positions * HEX_CHARS).tolist(),
            )
            steps = [
                (digests[:start], digests[start + HEX_CHARS :])
                for digests, start in sibling_groups
            ]
            for proof, step_index in zip(proofs, inverse.tolist()):
                proof.append(steps[step_index])
        return proofs

    def _children(
        self, nodes: np.ndarray, depth: int, parents: np.ndarray
    ) -> list[str]:
        """Return the concatenated hex digests of the existing children of each given parent at ``depth``."""
        children = parents[:, None] * self.arity + np.arange(self.arity)
        exists = children < self._width(depth + 1)
        children_hex = (
            nodes[self.addresses(depth + 1, children[exists])].tobytes().hex()
        )
        ends = (exists.sum(axis=1).cumsum() * HEX_CHARS).tolist()
        return [children_hex[start:end] for start, end in zip([0, *ends], ends)]

    def _width(self, depth: int) -> int:
        return -(-self.n_leaves // self.arity ** (self.height - depth))

    def _n_nodes(self, levels: int) -> int:
        return (self.arity**levels - 1) // (self.arity - 1)

    @staticmethod
    def _view(digests: bytes) -> np.ndarray:
        return np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)
