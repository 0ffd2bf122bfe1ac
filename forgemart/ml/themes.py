"""Cluster words into themes by comparing observed and expected co-occurrence in titles."""

import numpy as np

# Words are associated if their lift (observed / expected co-occurrence) reaches MIN_LIFT and the
# excess is above MIN_DEVIATIONS standard deviations or, for small samples, STRONG_CORRELATION.
MIN_LIFT = 1.1
MIN_DEVIATIONS = 4.0
STRONG_CORRELATION = 0.2
# Minimum share of a word's titles that must contain its neighbour, in excess of the expected share.
MIN_COOCCURRENCE = 0.02


def cluster_words(cooccurrence: np.ndarray, n_titles: float) -> np.ndarray:
    """Return each word's cluster label, which is the lowest word index in its cluster.

    ``cooccurrence[a, b]`` counts the titles containing both words; the diagonal holds document
    frequencies. Each word is first merged with its nearest neighbour, which also groups
    interchangeable words that co-occur with the same third word. Clusters are then merged
    agglomeratively until no associated pair remains.
    """
    doc_freq = np.diag(cooccurrence)
    observed = cooccurrence.astype(float)
    expected = np.outer(doc_freq, doc_freq) / (n_titles or 1)
    threshold = min(MIN_DEVIATIONS, STRONG_CORRELATION * n_titles**0.5)
    labels = np.arange(len(doc_freq))

    def compute_z_scores(rows) -> np.ndarray:
        z_scores = (observed[rows] - expected[rows]) / np.sqrt(expected[rows])
        return np.where(observed[rows] >= MIN_LIFT * expected[rows], z_scores, 0)

    def merge_clusters(left: int, right: int) -> None:
        target, source = sorted((labels[left], labels[right]))
        if target == source:
            return
        labels[labels == source] = target
        for counts in (observed, expected):
            counts[target] += counts[source]
            counts[:, target] += counts[:, source]
        is_root = labels == np.arange(len(labels))
        affinity[target] = affinity[:, target] = compute_z_scores(target) * is_root
        affinity[source] = affinity[:, source] = affinity[target, target] = 0

    affinity = compute_z_scores(slice(None))
    np.fill_diagonal(affinity, 0)
    neighbour_scores = affinity * (
        observed - expected >= MIN_COOCCURRENCE * doc_freq[:, None]
    )
    for word_index, row in enumerate(neighbour_scores):
        if row.max() > threshold:
            merge_clusters(word_index, row.argmax())
    while affinity.max(initial=0) > threshold:
        merge_clusters(*divmod(affinity.argmax(), len(labels)))
    return labels


def coherence(cooccurrence: np.ndarray, n_titles: float) -> float | None:
    """Return a theme's coherence: 0 if its words are independent, 1 if they always co-occur.

    The score is the frequency-weighted mean of each word's highest normalised pointwise mutual
    information (NPMI) with another word in the theme. Returns None for a single-word theme.
    """
    if len(cooccurrence) < 2:
        return None
    joint = np.maximum(cooccurrence, 1e-9) / n_titles
    marginals = np.diag(cooccurrence) / n_titles
    npmi = np.log(joint / np.outer(marginals, marginals)) / np.maximum(
        -np.log(joint), 1e-12
    )
    np.fill_diagonal(npmi, -1)
    return float(np.average(npmi.max(axis=1), weights=marginals))
