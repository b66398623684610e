SELECT record_id, customer_id,
       if(('0x' || substr(md5(customer_id::VARCHAR), 1, 8))::BIGINT % 100 < 80, 'train', 'test')
           AS side,
       (('0x' || substr(md5(customer_id::VARCHAR), 9, 8))::BIGINT % 3)::INT AS fold
FROM customer_history
