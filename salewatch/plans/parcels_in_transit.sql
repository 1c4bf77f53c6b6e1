-- Parcels on the way at the end of each hour that has an order or a delivery, per delivery partner.
WITH o AS (
  SELECT DISTINCT order_id, delivery_partner, order_timestamp AS placed, actual_delivery_timestamp AS done FROM shop_orders
  WHERE order_timestamp IS NOT NULL AND (actual_delivery_timestamp IS NULL OR actual_delivery_timestamp >= order_timestamp)),
h AS (
  SELECT delivery_partner, date_trunc('hour', placed) AS hour FROM o
  UNION
  SELECT delivery_partner, date_trunc('hour', done) FROM o WHERE done IS NOT NULL)
SELECT h.delivery_partner, h.hour,
  COUNT(*) FILTER (WHERE o.placed >= h.hour) AS ordered,
  COUNT(*) FILTER (WHERE o.done >= h.hour AND o.done < h.hour + INTERVAL 1 HOUR) AS delivered,
  COUNT(*) FILTER (WHERE o.done IS NULL OR o.done >= h.hour + INTERVAL 1 HOUR) AS in_transit
FROM h JOIN o ON o.delivery_partner IS NOT DISTINCT FROM h.delivery_partner AND o.placed < h.hour + INTERVAL 1 HOUR
GROUP BY 1, 2
