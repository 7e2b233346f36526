-- The positive share of 14 bars' money flow.
WITH flows AS (
    SELECT *,
           typical * volume
               * coalesce(sign(typical - lag(typical) OVER (PARTITION BY ticker ORDER BY bar_date)), 0) AS flow
    FROM (SELECT *, (high_price + low_price + close_price) / 3 AS typical FROM finite_bars)
), sums AS (
    SELECT ticker, bar_date, count(flow) OVER w AS n_flows,
           sum(IF(flow > 0, flow, 0)) OVER w AS p, sum(IF(flow < 0, -flow, 0)) OVER w AS n
    FROM flows WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 13 PRECEDING)
)
SELECT ticker, bar_date, IF(n_flows = 14, 100 * p / nullif(p + n, 0), NULL) AS mfi FROM sums
