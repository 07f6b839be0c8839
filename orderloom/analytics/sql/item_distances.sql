SELECT item.*,
       2 * 6371 * asin(sqrt(
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)
       )) AS km
FROM gold_fact_order_items AS item
LEFT JOIN locations AS a ON a.party = 'seller' AND a.id = seller_id
LEFT JOIN locations AS b ON b.party = 'customer' AND b.id = customer_id
