"""Groups of rows in sorted batches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each group of rows that are equal in ``keys``, from batches sorted by them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy(copy=True)
        new[0] = not held or bool((held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any())
        cuts = [*new.nonzero()[0].tolist(), len(batch)]
        if cuts[0] > 0:
            held.append(batch.iloc[: cuts[0]])
        for a, b in zip(cuts, cuts[1:]):
            if held:
                yield _joined(held)
            held = [batch.iloc[a:b]]
    if held:
        yield _joined(held)


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return parts[0].reset_index(drop=True) if len(parts) == 1 else pd.concat(parts, ignore_index=True)
