SELECT * FROM fact_sessions WHERE session_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-20'
