SELECT tag, sum(total_revenue) AS revenue FROM ${customer_tag_rows} GROUP BY tag
