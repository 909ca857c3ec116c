SELECT car_id, project_name, is_sold, cost, deal_price, detection_level, operate_status
FROM inventory JOIN financials USING (car_id)
