"""A task-local Merkle subtree whose parent nodes cache their SHA-256 midstates.

A hex digest is 64 bytes, exactly one SHA-256 block. The midstate saved before each child therefore
covers all of its left siblings, which never need to be rehashed.
"""

from binascii import hexlify
from collections.abc import Sequence
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa

FAN_OUT = 3
_HEX_DIGEST_LENGTH = 64

# A node's left and right sibling digests, concatenated per side.
ProofStep = tuple[bytes, bytes]


class ParentNode:
    """An internal node holding the ``digest`` of its children and the midstate before each one."""

    def __init__(self, children: Sequence[bytes]) -> None:
        hasher, self._midstates = sha256(), []
        for child in children:
            self._midstates.append(hasher.copy())
            hasher.update(child)
        self._children = b"".join(children)
        self.digest = hexlify(hasher.digest())

    def step(self, slot: int) -> ProofStep:
        return (
            self._children[: _HEX_DIGEST_LENGTH * slot],
            self._children[_HEX_DIGEST_LENGTH * (slot + 1) :],
        )

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest with one child replaced, hashing only it and its right siblings."""
        hasher = self._midstates[slot].copy()
        hasher.update(replacement + self._children[_HEX_DIGEST_LENGTH * (slot + 1) :])
        return hexlify(hasher.digest())


class Tile:
    """A subtree of ``height`` levels built over consecutive nodes, with its path to the root.

    ``root_path`` holds the proof steps from the tile's single ``top`` node to the tree's root.
    """

    def __init__(
        self, nodes: Sequence[bytes], height: int, root_path: Sequence[ProofStep] = ()
    ) -> None:
        self._size = len(nodes)
        self._levels: list[list[ParentNode]] = []
        for _ in range(height):
            self._levels.append(
                [ParentNode(children) for children in batched(nodes, FAN_OUT)]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.top,) = nodes

        self._ancestors: list[tuple[ParentNode, int]] = []
        digest = self.top
        for left, right in root_path:
            children = left + digest + right
            parent = ParentNode(
                [
                    children[i : i + _HEX_DIGEST_LENGTH]
                    for i in range(0, len(children), _HEX_DIGEST_LENGTH)
                ]
            )
            self._ancestors.append((parent, len(left) // _HEX_DIGEST_LENGTH))
            digest = parent.digest

    def fold(self, position: int, digest: bytes) -> bytes:
        """Recompute the root with the tile's node at ``position`` replaced by ``digest``."""
        for parents in self._levels:
            position, slot = divmod(position, FAN_OUT)
            digest = parents[position].fold(slot, digest)
        for parent, slot in self._ancestors:
            digest = parent.fold(slot, digest)
        return digest

    def proofs(self) -> pa.ListArray:
        """Return each node's inclusion proof as a list of (``left``, ``right``) structs."""
        depth = len(self._levels) + len(self._ancestors)
        steps = []
        step_indices = np.empty((self._size, depth), np.int64)
        for level, parents in enumerate(self._levels):
            step_indices[:, level] = (
                len(steps) + np.arange(self._size) // FAN_OUT**level
            )
            steps += [
                parent.step(slot) for parent in parents for slot in range(FAN_OUT)
            ]
        step_indices[:, len(self._levels) :] = len(steps) + np.arange(
            len(self._ancestors)
        )
        steps += [parent.step(slot) for parent, slot in self._ancestors]
        step_array = pa.array(
            steps, pa.struct({"left": pa.string(), "right": pa.string()})
        )
        offsets = pa.array(np.arange(self._size + 1) * depth, pa.int32())
        return pa.ListArray.from_arrays(offsets, step_array.take(step_indices.ravel()))
