import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def prose(rng):
    """Makes up words and texts for the tests."""

    def make(n, syllables=("ka", "lo", "mi", "ter", "su", "on", "ve", "ra")):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))

    return make
