SELECT model_name, total_revenue, row_number() OVER (ORDER BY total_revenue DESC, model_name ASC) AS revenue_rank FROM model_totals
