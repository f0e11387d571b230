SELECT case_no AS id, * FROM readiness_cases
