SELECT * FROM loans WHERE status = 'Открыт'
