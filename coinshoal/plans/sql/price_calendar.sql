SELECT DISTINCT
    price_date, year(price_date)::INT AS year, month(price_date)::INT AS month, day(price_date)::INT AS day,
    open_usd, high_usd, low_usd, close_usd, adj_close, volume_usd
FROM price_book
