"""Mergeable state for the per-trade indicators: SMA, EMA and on-balance volume (OBV)."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np

from closecast.functions.recurrences import SeededEma, span_to_alpha

SMA_WINDOW = 50
EMA_SPAN = 200

_EMA_ALPHA = span_to_alpha(EMA_SPAN)


def _signed_volumes(
    prices: np.ndarray, quantities: np.ndarray, previous_price: float
) -> np.ndarray:
    return np.where(
        np.diff(prices, prepend=previous_price) < 0, -quantities, quantities
    )


@dataclass
class TradeTrendState:
    """Indicator state for a contiguous segment of trades, computed as a standalone series."""

    n_trades: int = 0
    first_price: float = 0.0
    first_quantity: int = 0
    last_prices: list[float] = field(default_factory=list)
    level: float = 0.0
    balance: int = 0

    @classmethod
    def of(cls, prices: np.ndarray, quantities: np.ndarray) -> TradeTrendState:
        return cls(
            n_trades=len(prices),
            first_price=float(prices[0]),
            first_quantity=int(quantities[0]),
            last_prices=prices[-SMA_WINDOW:].tolist(),
            level=float(SeededEma(_EMA_ALPHA).advance(prices)[-1]),
            balance=int(_signed_volumes(prices, quantities, prices[0]).sum()),
        )

    def extend(self, next_state: TradeTrendState) -> None:
        """Merge the state of the next segment into this one, in place.

        ``next_state`` seeded its EMA with its own first price and counted its first trade as an uptick.
        Both assumptions are corrected here; the EMA seed error decays with each trade in the segment.
        """
        if not self.n_trades:
            vars(self).update(vars(next_state))
            return
        is_downtick = next_state.first_price < self.last_prices[-1]
        self.level = next_state.level + (1 - _EMA_ALPHA) ** next_state.n_trades * (
            self.level - next_state.first_price
        )
        self.balance += next_state.balance - 2 * next_state.first_quantity * is_downtick
        self.last_prices = (self.last_prices + next_state.last_prices)[-SMA_WINDOW:]
        self.n_trades += next_state.n_trades

    def advance(
        self, prices: np.ndarray, quantities: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update the state with the next trades and return the SMA, EMA and OBV after each trade."""
        padded = np.concatenate(
            (
                np.full(SMA_WINDOW - len(self.last_prices), np.nan),
                self.last_prices,
                prices,
            )
        )
        sma = np.convolve(padded[1:], np.ones(SMA_WINDOW), "valid") / SMA_WINDOW
        ema_state = SeededEma(_EMA_ALPHA, seen=self.n_trades, level=self.level)
        ema = ema_state.advance(prices, shown_from=EMA_SPAN)
        obv = (
            self.balance
            + _signed_volumes(prices, quantities, padded[SMA_WINDOW - 1]).cumsum()
        )
        self.extend(TradeTrendState.of(prices, quantities))
        return sma, ema, obv

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> TradeTrendState:
        return cls(**json.loads(text))
