"""What training a toxicity model takes."""

from __future__ import annotations

import tracemalloc

import numpy as np

from orderstar.llm import toxicity


def test_training_memory_stays_near_the_size_of_its_texts():
    # Words made up for the test; "blorft" plays the insult.
    rng = np.random.default_rng(5)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (60_000, 9))]
    texts = [" ".join(rng.choice(words, 1_000)) + " blorft" * (i % 2) for i in range(400)]
    tracemalloc.start()
    model = toxicity.train(texts, np.arange(400) % 2 == 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.words(["blorft"]) > 0 > model.words([words[0]])
    assert peak < 12 * sum(map(len, texts))
