SELECT * FROM fact_purchases WHERE list_contains(platform, 'windows')
