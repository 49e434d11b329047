"""Error-correcting output codes with loss-weighted decoding (Escalera et al., 2010)."""

import math

import numpy as np

_MAX_EXHAUSTIVE_CLASSES = 6
_RANDOM_CODE_TRIALS = 200


def generate_codewords(num_classes: int) -> np.ndarray:
    """Return a coding matrix with one well-separated codeword of +1 and -1 per class.

    Small class counts use an exhaustive code with one bit per binary split of the classes. Larger
    counts use the best of many random codes of ``ceil(10 * log2(num_classes))`` bits.
    """
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], (num_classes, 1)), math.ceil(10 * math.log2(num_classes))
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return max(candidates, key=least_distance)


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert the binary classifiers' ``margins`` to class probabilities for each row.

    The distance to a codeword is the logistic loss of its bits, each weighted by the
    ``reliability`` of that bit's classifier on that class. The classifiers are correlated because
    they train on the same data, so distances are divided by the code's minimum Hamming distance
    before the softmax.
    """
    weights = code.shape[1] * reliability / reliability.sum(axis=1, keepdims=True)
    distances = sum(
        np.logaddexp(0, -sign * margins) @ (weights * (code == sign)).T
        for sign in (1, -1)
    )
    scores = np.exp(
        (distances.min(axis=1, keepdims=True) - distances)
        / max(least_distance(code), 1)
    )
    return scores / scores.sum(axis=1, keepdims=True)
