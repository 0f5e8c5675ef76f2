-- Every product on every grocery page, priced by its first item.
SELECT feed, page_id, product_no, fetched_at, store_id, store_name, zip_code, term, product.upc,
    product.productId AS product_id, product.description AS product_name, product.brand,
    coalesce(array_to_string(product.categories, ','), '') AS category, product.items[1].size AS size,
    product.items[1].price.regular AS regular_price, product.items[1].price.promo AS promo_price,
    coalesce(nullif(promo_price, 0), regular_price) AS price, product.items[1].fulfillment AS channels
FROM grocery_pages, unnest(products) WITH ORDINALITY AS listed(product, product_no)
