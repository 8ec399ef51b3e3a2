"""Small made-up texts for the tests, odd ones included."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu") for b in ("ben", "dor", "fil", "gast", "hum", "jik")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, single-character, non-ASCII, unspaced and very long texts."""
    return [None, "", " \n\t ", "a", "Ä ö ß 𝒳𝒴 é", "x" * 3000, "ab " * 4000, "one two", "one two", "a\x00b \x1c c"]


def corpus(seed: int, count: int, words: int = 60, copies: int = 6) -> list[str | None]:
    """Random texts, exact copies, copies with one word changed, and the odd texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 2 * words)) for _ in range(count)]
    base = prose(rng, words).split()
    for _ in range(copies):
        changed = list(base)
        changed[rng.randrange(words)] = rng.choice(WORDS)
        texts += [" ".join(base), " ".join(changed)]
    return texts + odd_texts()


def components(items: list, links: list[tuple]) -> dict:
    """Least item that each item is linked to, by repeated merging."""
    root = {i: i for i in items}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in items}
