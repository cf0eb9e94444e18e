SELECT * FROM order_log WHERE last_edited_when > TIMESTAMP '2017-06-29 00:00:00'
