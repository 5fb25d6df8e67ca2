-- Products missing a listed VAT name only by spelling (NFC, outer blanks, letter case).
WITH un AS (SELECT product_id, name, lower(trim(nfc_normalize(name))) AS norm FROM products
            WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM vat_rates)),
l AS (SELECT name AS listed_name, vat_percentage AS listed_rate, lower(trim(nfc_normalize(name))) AS norm FROM vat_rates)
SELECT un.product_id, un.name, min(l.listed_name) AS listed_name, arg_min(l.listed_rate, l.listed_name) AS listed_rate
FROM un JOIN l USING (norm) GROUP BY 1, 2
