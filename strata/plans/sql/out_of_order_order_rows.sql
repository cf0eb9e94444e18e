SELECT * FROM (
    SELECT l.*, (SELECT max(e.last_edited_when) FROM order_log e
                 WHERE e.order_id = l.order_id AND e.process_batch_key < l.process_batch_key) AS newest_earlier_edit
    FROM order_log l
) WHERE newest_earlier_edit > last_edited_when
