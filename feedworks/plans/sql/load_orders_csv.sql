SELECT * EXCLUDE (file_id, line_no) FROM ${stream_land_order_files}
