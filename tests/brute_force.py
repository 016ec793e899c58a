"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from collections.abc import Sequence

import numpy as np


def kmeans(
    points: Sequence[tuple], initial_centroids: Sequence[tuple], iterations: int
) -> list[tuple]:
    """Cluster (x, y, weight) points and return each centroid's position, point count and weight."""
    coords = np.array(points)[:, :2]
    weights = np.array(points)[:, 2]
    centroids = np.array(initial_centroids)
    for _ in range(iterations):
        nearest = ((coords[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        masks = [nearest == cluster for cluster in range(len(centroids))]
        for cluster, mask in enumerate(masks):
            if mask.any():
                centroids[cluster] = np.average(
                    coords[mask], axis=0, weights=weights[mask]
                )
    return [
        (*xy, mask.sum(), weights[mask].sum())
        for xy, mask in zip(centroids, masks, strict=True)
    ]


def min_mean_distance(points: Sequence[tuple[float, float]]) -> float:
    """Find the minimum mean distance to the points by coarse-to-fine grid search."""
    coords = np.array(points)
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=-1).reshape(
        -1, 2
    )
    best = coords.mean(axis=0)
    radius = np.ptp(coords, axis=0).max()
    for _ in range(50):
        candidates = best + radius * offsets
        mean_distances = np.linalg.norm(candidates[:, None] - coords, axis=2).mean(
            axis=1
        )
        best = candidates[mean_distances.argmin()]
        radius = radius * 0.65
    return mean_distances.min()


def area_under_curve(scored: Sequence[tuple[int | None, float]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    positives, negatives = (
        np.array([s for label, s in scored if label == target]) for target in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def csv_records(lines: Sequence[str], widths: Sequence[int]) -> list[tuple[int, str]]:
    """Split a file's lines into (line number, record) pairs with a sequential scan.

    A record spans lines only if the next line with an odd number of quotes completes it. The span
    is rejected if it violates the column `widths` and an inner line has the expected field count.
    """
    records, start = [], 0
    while start < len(lines):
        end = start
        if lines[start].count('"') % 2 and parse_csv_fields(lines[start] + '"'):
            unbalanced = (
                i for i in range(start + 1, len(lines)) if lines[i].count('"') % 2
            )
            closing = next(unbalanced, None)
            if closing and parse_csv_fields('"' + lines[closing]):
                end = closing
        span = lines[start : end + 1]
        records += enumerate(
            span if _is_false_span(span, widths) else ["\n".join(span)], start + 1
        )
        start = end + 1
    return records


def _is_false_span(lines: Sequence[str], widths: Sequence[int]) -> bool:
    if all(len(parse_csv_fields(line) or []) != len(widths) for line in lines[1:-1]):
        return False
    fields = parse_csv_fields("\n".join(lines)) or []
    exceeds_width = any(
        "\n" in field and len(field) > width for field, width in zip(fields, widths)
    )
    return len(fields) != len(widths) or exceeds_width


def parse_csv_fields(record: str) -> list[str] | None:
    """Parse a record's fields character by character; return None if it is malformed."""
    fields, state = [""], "start"
    for char in record.removesuffix("\r"):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.replace('"', "")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields
