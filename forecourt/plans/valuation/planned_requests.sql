SELECT id_che300 AS select_model_id, DATE '2018-07-01' AS select_regdate FROM project_config WHERE is_future = 2
