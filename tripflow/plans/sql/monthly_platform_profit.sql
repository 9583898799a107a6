SELECT business || CAST(month(date) AS VARCHAR) AS business_month,
       CAST(sum(CAST(rideshare_profit AS DECIMAL(18,2))) AS DOUBLE) AS platform_profits
FROM enriched_trips GROUP BY 1
