-- Each basket's distinct tickers.
SELECT basket_id, ticker, min(list_pos) AS list_pos FROM watchlist GROUP BY ALL
