"""Prediction and clustering models trained on order data.

Prediction jobs train only on data from before their ``cutoff`` date and return later actuals alongside the
predictions, so every run also serves as a backtest on held-out data.
"""

from datetime import date

DEFAULT_CUTOFF = date(2024, 6, 1)
