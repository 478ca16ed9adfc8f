"""Python reference implementations of the parsing rules and model, used to verify Spark results."""

import datetime
import math
import re

import numpy as np


def is_present(text):
    return text not in (None, "", "null")


def parse_number(text):
    if text is None or not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def integer(text):
    return int(text) if text and re.fullmatch(" *[+-]?[0-9]+ *", text) else None


def has_eight_digits(text):
    return text is not None and len(text) == 8 and text.isascii() and text.isdigit()


def day(text):
    if not has_eight_digits(text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def parse_discount(discount, calendar=False):
    parts = (
        [parse_number(part) for part in discount.split(":")]
        if discount is not None
        else []
    )
    if len(parts) == 1:
        return 1 - parts[0] if calendar and parts[0] is not None else parts[0]
    if len(parts) == 2 and not calendar:
        return parts[1]
    if len(parts) in (2, 3) and None not in parts[:2] and parts[0] > 0:
        return parse_number(str(parts[1] / parts[0]))
    return None


def label(date_received, date_used, calendar=False):
    start, end = map(day if calendar else integer, (date_received, date_used))
    if start is None or end is None:
        return 0
    return int(0 <= ((end - start).days if calendar else end - start) <= 15)


def inputs(row, calendar=False):
    """Extract the six model features from an offline log row."""
    discount, raw_distance, date_received = row[3:6]
    month = weekday = 0
    if calendar and day(date_received):
        month = day(date_received).month
        weekday = day(date_received).isoweekday()
    elif not calendar and has_eight_digits(date_received):
        month = int(date_received[4:6])
        weekday = int(date_received[6:]) % 7 + 1
    distance = 11 if parse_number(raw_distance) is None else parse_number(raw_distance)
    return [
        parse_discount(discount, calendar) or 0,
        distance,
        month,
        weekday,
        weekday > 5,
        month in (11, 12),
    ]


def build_design_matrix(rows, calendar=False):
    """Build the feature matrix for offline log rows."""
    return np.array([inputs(row, calendar) for row in rows], dtype=float)


def labels(rows, calendar=False):
    return np.array([label(row[5], row[6], calendar) for row in rows])


def probabilities(x, intercept, weights):
    return np.exp(-np.logaddexp(0, -(intercept + x @ np.asarray(weights))))


def log_loss(x, y, intercept, weights):
    return np.logaddexp(0, (1 - 2 * y) * (intercept + x @ np.asarray(weights))).mean()


def objective(x, y, intercept, weights):
    magnitudes = np.abs(weights * x.std(axis=0, ddof=1))
    return (
        log_loss(x, y, intercept, weights)
        + 0.005 * magnitudes.sum()
        + 0.0025 * (magnitudes**2).sum()
    )


def fit_to_convergence(x, y, penalty=0.01, l1_share=0.5):
    """Fit elastic-net logistic regression by proximal gradient; return (intercept, weights)."""
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    z = (x - x.mean(axis=0)) / scale
    step = 1 / (max(np.linalg.eigvalsh(z.T @ z / len(z)).max(), 1) / 4 + penalty)
    intercept, weights = 0.0, np.zeros(x.shape[1])
    for _ in range(20_000):
        error = probabilities(z, intercept, weights) - y
        updated = weights - step * (
            z.T @ error / len(z) + penalty * (1 - l1_share) * weights
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step * penalty * l1_share, 0
        )
        max_delta = max(np.abs(updated - weights).max(), abs(error.mean()))
        intercept = intercept - step * error.mean()
        weights = updated
        if max_delta < 1e-8:
            break
    return intercept - (weights / scale) @ x.mean(axis=0), weights / scale


def auc(scores, y):
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count 0.5)."""
    scores, y = np.asarray(scores), np.asarray(y)
    negatives = scores[y == 0]
    concordance = [
        (score > negatives).mean() + (score == negatives).mean() / 2
        for score in scores[y == 1]
    ]
    return float(np.mean(concordance))
