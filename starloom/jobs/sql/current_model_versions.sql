SELECT model_id, scd_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to_display
FROM @snapshot_model_history
