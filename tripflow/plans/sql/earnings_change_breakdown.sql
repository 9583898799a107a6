WITH r AS (SELECT business, month(date) AS m, Pickup_Borough AS p, Dropoff_Borough AS d,
                  count(*) AS n, sum(driver_total_pay) AS pay
           FROM enriched_trips WHERE month(date) <= 5 AND driver_total_pay IS NOT NULL GROUP BY ALL),
b AS (SELECT business, m, sum(n) AS n, sum(pay) AS pay FROM r GROUP BY ALL),
q AS (SELECT x.business, x.m, sum(x.n * (x.pay / x.n - y.pay / y.n)) AS rate
      FROM r x JOIN r y ON x.business IS NOT DISTINCT FROM y.business AND x.m = y.m + 1
                       AND x.p IS NOT DISTINCT FROM y.p AND x.d IS NOT DISTINCT FROM y.d GROUP BY ALL),
e AS (SELECT x.business, x.m, x.pay - y.pay AS change, (x.n - y.n) * y.pay / y.n AS volume, coalesce(q.rate, 0) AS rate
      FROM b x JOIN b y ON x.business IS NOT DISTINCT FROM y.business AND x.m = y.m + 1
      LEFT JOIN q ON q.business IS NOT DISTINCT FROM x.business AND q.m = x.m)
SELECT business, CAST(m AS INTEGER) AS Month, round(change, 6) AS earnings_change, round(volume, 6) AS volume_effect,
       round(rate, 6) AS rate_effect, round(change - volume - rate, 6) AS mix_effect FROM e
