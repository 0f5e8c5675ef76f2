SELECT * FROM (
    SELECT countryiso3, commodity_id, unit, year(date)::INT AS price_year, strftime(date, 'm%m') AS month_name, usdprice
    FROM ({{analytics.dollar_prices}})
    WHERE pricetype = 'Retail'
) PIVOT (
    avg(usdprice) FOR month_name IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
)
