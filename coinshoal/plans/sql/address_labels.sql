SELECT addr_id, lower(trim(addr_label, ' ')) AS addr_label, reported_at
FROM address_book
WHERE trim(addr_label, ' ') <> ''
