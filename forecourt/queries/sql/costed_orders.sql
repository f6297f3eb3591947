-- The facts as of 2025-07-30, with natural ids.
-- uses: billed_orders
SELECT * FROM billed_orders WHERE order_date BETWEEN DATE '2022-07-30' AND DATE '2026-07-30'
