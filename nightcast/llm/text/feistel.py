"""Keyed permutations of an integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math

_NUM_ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``. Each ``(key, tweak)`` pair gives an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        derived_key = (
            hashlib.sha256(key).digest()
            + hashlib.sha256(f"{size:x}:{tweak}".encode()).digest()
        )
        self._keyed = hashlib.shake_256(derived_key)

    def encrypt(self, value: int) -> int:
        """Encrypt ``value``. The network's domain is a perfect square, so cycle-walk until the result is below ``size``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_NUM_ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Decrypt ``value``; the inverse of ``encrypt``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self.size:
                return value

    def advance(self, value: int, steps: int) -> int:
        """Shift ``value`` by ``steps`` in the keyed cyclic order. Unlike ``encrypt``, one step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self.size)

    def _scramble(self, round_index: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + half_block.to_bytes(self._width))
        return int.from_bytes(hasher.digest(self._width + 8))
