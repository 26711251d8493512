"""SQL expressions for probabilities, losses and confusion matrix metrics."""

from __future__ import annotations

CONFUSION_CELLS = {
    "tp": "label = 1 AND prediction = 1",
    "fp": "label = 0 AND prediction = 1",
    "tn": "label = 0 AND prediction = 0",
    "fn": "label = 1 AND prediction = 0",
}
CONFUSION_COUNTS = [
    f"count_if({condition}) AS {name}" for name, condition in CONFUSION_CELLS.items()
]


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


RATIOS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + tn + fn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
RATIO_COLUMNS = [f"{expression} AS {name}" for name, expression in RATIOS.items()]
METRICS = (*RATIOS, "roc_auc")


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def log_loss(log_odds: str, label: str) -> str:
    """Compute a numerically stable per-row log loss that stays finite for extreme log-odds."""
    return f"greatest({log_odds}, 0D) - {label} * {log_odds} + log1p(exp(-abs({log_odds})))"


def positive_class_element(array: str) -> str:
    """Extract the class 1 element of a per-class array, or null if it is missing or NaN."""
    return f"nanvl(get({array}, 1), NULL)"
