"""Keyed permutations of whole numbers by a Feistel network."""

from __future__ import annotations

import hashlib

import numpy as np

from civicstar.llm.words import mix

ROUNDS = 8


def permute_numbers(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map 0..size-1 onto itself: each number has its own image, in no visible order.

    The network permutes the least even number of bits that holds ``size``; an image of ``size``
    or more is permuted again until it is below, which ends since the permutation is a cycle.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    images = np.array(numbers, np.uint64)
    open_ = np.arange(len(images))
    while len(open_):
        left, right = images[open_] >> np.uint64(half), images[open_] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        images[open_] = left << np.uint64(half) | right
        open_ = open_[images[open_] >= size]
    return images.astype(np.int64)


def _round(secret: bytes, turn: int, size: int, value: int) -> int:
    text = f"{turn}/{size}/{value}".encode()
    return int.from_bytes(hashlib.blake2b(text, key=secret, digest_size=16).digest(), "big")


def encrypt_number(value: int, size: int, secret: bytes) -> int:
    """Permute 0..size-1 under a secret key; ``value`` must be in that range.

    The halves are residues of two factors whose product just covers ``size``; a result outside
    the range is permuted again.
    """
    if size < 2:
        return value
    wide = int((size - 1) ** 0.5) + 1
    while wide * wide < size:
        wide += 1
    while True:
        left, right = divmod(value, wide)
        for turn in range(ROUNDS):
            left, right = right, (left + _round(secret, turn, size, right)) % wide
        value = left * wide + right
        if value < size:
            return value
