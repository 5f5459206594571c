-- Ranked rows read back from nested snapshots: the snapshot rows with a non-empty product body.
SELECT run_id, query, position, productId FROM @product_features AS p
