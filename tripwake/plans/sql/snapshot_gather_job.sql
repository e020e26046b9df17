SELECT fetched_at::DATE AS snapshot_date, vehicle_id, json_type(body) = 'ARRAY' AS is_array,
       if(is_array, json_array_length(body)::BIGINT, NULL) AS n_records
FROM breadcrumb_responses SEMI JOIN fleet USING (vehicle_id)
WHERE json_valid(body)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, vehicle_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
