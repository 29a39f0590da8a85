SELECT * FROM {{ received_usage }}
