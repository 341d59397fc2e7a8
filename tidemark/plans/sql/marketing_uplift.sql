-- Spend plus 0.3 on promotion rows, clipped to [0, 1]; NULL for NULL/NaN spend or NULL promo flag.
SELECT sku_id, date, loaded_at, marketing_spend,
       CASE WHEN marketing_spend IS NULL OR isnan(marketing_spend) OR is_promo IS NULL THEN NULL
            ELSE least(greatest(CASE WHEN is_promo = 1 THEN marketing_spend + 0.3::DOUBLE ELSE marketing_spend END,
                                0.0::DOUBLE), 1.0::DOUBLE) END AS spend_after
FROM daily_sales
