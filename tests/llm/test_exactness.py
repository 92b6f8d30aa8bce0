"""Hashes, scores and masks where simpler forms of them fail; all texts are made up for these tests."""

from __future__ import annotations

import itertools
import random
import resource

import numpy as np
import pyarrow as pa
import pytest

from growthlens.llm import language
from growthlens.llm.decontamination import MASKS
from growthlens.llm.quality import features
from growthlens.llm.words import words_of


def alternating(n: int, a: str, b: str) -> str:
    """The Thue-Morse sequence: it has the same power sums as its mirror image."""
    return "".join(b if i.bit_count() % 2 else a for i in range(n))


@pytest.mark.parametrize("n", [64, 1024, 4096])
def test_alternating_words_have_different_hashes(n):
    texts = pa.array([alternating(n, "a", "b"), alternating(n, "b", "a"), alternating(n, "A", "b")])
    folded = np.concatenate([words.hashes for _, words in words_of(texts)])
    exact = np.concatenate([words.hashes for _, words in words_of(texts, fold_case=False)])
    assert folded[0] == folded[2] != folded[1] and len(set(exact)) == 3


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["same", "same same", "", None, " same", "other words here", "here", "x " * 50, "x"]
    alone = [next(features(pa.array([t], pa.string()), np.zeros((1, 1)))) for t in texts]
    together = list(features(pa.array(texts), np.zeros((len(texts), 1))))
    for (ids, values), (other_ids, other_values) in zip(alone, together):
        assert (ids == other_ids).all() and (values == other_values).all()


def test_many_short_texts_take_little_memory():
    rng = random.Random(1)
    data = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(40_000)).encode()
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    vectors = language.profiles(np.frombuffer(data, np.uint8), np.arange(0, len(data) + 1, 12))
    assert vectors.shape == (10_000, language.WIDTH) and vectors.any(axis=1).all()
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000


@pytest.mark.parametrize("words,changed", [(14, 1), (15, 2), (16, 3), (20, 4), (21, 4)])
def test_some_mask_fits_wherever_words_are_changed(words, changed):
    masks = [{i for i, c in enumerate(mask) if c == "1"} for mask in MASKS]
    windows = [{at + i for i in mask} for mask in masks for at in range(words - max(mask))]
    for places in itertools.combinations(range(1, words - 1), changed):
        assert any(window.isdisjoint(places) for window in windows)
