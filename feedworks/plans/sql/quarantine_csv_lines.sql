SELECT file_id, line_no, reason, line FROM ${judged_order_lines} WHERE reason IS NOT NULL
