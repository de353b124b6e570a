"""A small labelled table from which the finder of personal data learns.

Each line is one text; personal data in it stands as {kind|text}. All people, places
and numbers are made up. Lines without braces show what is no personal data.
"""

LABELLED_LINES = """
My name is {name|Anna Berg} and I am writing about my order.
My name is {name|Tomas Okafor}.
Hello, my name is {name|Priya Nair Menon} and I live in the north.
Name: {name|Karin Lund}
Name: {name|Oluwaseun Ade}
Full name: {name|Marco De Santis}
Customer name: {name|Helen Cho}, age 41
Patient: {name|Robert Hale}
Contact: {name|Ingrid Moe}, second floor
Please ask for {name|Mr. Daniel Frost} at the desk.
We met {name|Mrs. Okonkwo} and {name|Dr. Lee} on Monday.
The letter was signed by {name|Mr. Paul Whitaker} in May.
It was {name|Ms. Rivera} who called the bank.
Then {name|Dr. Emil Novak} examined the patient again.
Dear {name|Julia Stone}, thank you for the parcel.
Dear {name|Mr. Hughes}, we have received your payment.
Dear customer, we have received your payment.
Dear Sir or Madam, please find the report attached.
Regards, {name|Lena Fischer}
Kind regards, {name|Samuel Ortiz}
Ich heiße {name|Jürgen Vogel} und wohne in der Stadt.
Mein Name ist {name|Sabine Kranz}.
Sehr geehrter {name|Herr Baumann}, vielen Dank.
Wir haben {name|Frau Yilmaz} gestern getroffen.
Je m'appelle {name|Claire Dubois} et je suis ici.
Nous avons vu {name|Madame Lefort} hier.
Me llamo {name|Lucía Herrera} y vivo aquí.
Hablamos con {name|Señora Campos} ayer.
I live at {address|12 Mill Road} near the station.
She lives at {address|7 Old Church Lane} with her sister.
He lived at {address|301 West Pine Street} until spring.
Address: {address|48 Harbour Street}
Address: {address|5 Rose Avenue}, ground floor
Home address: {address|1190 Lake Drive}
Send it to {address|23 Station Road} by Friday.
The parcel went to {address|86 Elm Street} by mistake.
Adresse: {address|Lindenweg 14}
Anschrift: {address|Hauptstraße 201}
Ich wohne in der {address|Gartenstraße 9} im Norden.
J'habite au {address|15 rue Pasteur} depuis mai.
Vivo en la {address|calle Mayor 33} desde enero.
Phone: {local_phone|555-0142}
Phone: {local_phone|(020) 5550 0199}
Tel. {local_phone|030 5550 1234}
Telephone {local_phone|0171 555 01 22} after six
Call me at {local_phone|555-0177} tonight.
Please call {local_phone|(415) 555-0133} before noon.
My mobile is {local_phone|07700 900 123}, call any time.
Telefon: {local_phone|089/5550123}
Téléphone: {local_phone|01 55 50 01 23}
Teléfono: {local_phone|955 550 147}
Date of birth: {birth_date|1984-03-12}
Date of birth: {birth_date|07/11/1990}
Date of birth: {birth_date|2002-10-30}
Born: {birth_date|1969-07-01}
Born on {birth_date|3 May 1977} in a small town.
She was born on {birth_date|21 October 1962} and moved later.
Birthday: {birth_date|14.02.2001}
Geboren am {birth_date|05.09.1958} in einem Dorf.
Geburtsdatum: {birth_date|30.12.1995}
Né le {birth_date|2 avril 1969} à la campagne.
Fecha de nacimiento: {birth_date|16/08/1988}
IBAN: {account|DE00 1234 5678 9012 3456 78}
IBAN {account|GB00BANK12345612345678}
Account number: {account|00123456789}
Account number {account|4451 2290 11} was closed.
Passport number: {account|X1234567}
Passport no. {account|K00812345}
Social security number: {account|000-12-3456}
Kontonummer: {account|0099887766}
The meeting is on 12 March 2024 in room 14.
The Northern Railway opened the Green Valley line in 1912.
In the Middle Ages the Old Bridge was the only way across.
Chapter 4. The House of Commons met again in June.
Order 5512 was shipped on 2024-05-02 and arrived late.
Version 2.14 of the program was released on 03/04/2021.
The price rose from 1,250 to 1,399 within 12 months.
Our office is closed on Monday. The Annual Report is online.
Model: Falcon Ultra. Colour: Dark Blue. Weight: 450 g
Total: 1999. Tax: 170. Please pay within 30 days.
Call the function with 2 arguments. It returns 555 or 0.
Please call again later. Please ask for help at the desk.
See pages 120-135 and 140 for details.
Name the file after the project. The name is not important.
The address of the server is not public.
The phone was invented in 1876. A phone costs 300 today.
He was born in winter. They live at the coast.
License: free to use. Copyright 2019 The Project Authors.
Der Zug fährt am 12. März von Gleis 9 nach Norden.
Die Neue Straße ist sehr lang. Der Alte Markt auch.
Le Grand Pont est fermé depuis le 3 mai 2018.
La Plaza Grande tiene 4 fuentes. El Museo abre a las 10.
Thank you for your letter. Yes. No. Of course. Never.
This Week In History: The First Public Library
Water Boils At 100 Degrees. Salt Melts Ice.
total = 4500 ; count = 12 ; name = value ; phone = none
{{ }} [ ] ( ) 1 2 3 4 5 6 7 8 9 10 11 12
A B C D E F G
The rain had stopped by then. Nobody was in the street. It was late, and the shops were shut.
They looked at the map again. Then they took the path on the left. That was a mistake.
Most of it was sold. There was little left to do, so we went home with her and the dog.
It is hard to say who is right. Both of them are. Or neither is. Time will tell.
Was it worth it? For him it was. For me it is not. Ask me again in a year. Thanks.
This is the end of the first part. On the next page we look at what came of it. Read on.
The work is done by hand. At night the machines are off. In the morning they start again.
What a day! An hour later the sun was out. Others had been there before us. These left early.
There is a road to the north and a road to the south. To the east lies the sea. By day it is blue.
That is all. Anyone can do that. Everyone has to. From this it follows. Under the law it must be so.
Licensed under the terms of the Free License, Version 2.0 (the "License"); see the file for details.
This program is free software under the GNU General Public License, version 3 or later.
See the Apache License and the Mozilla Public License. The United Nations met in New York.
Es war spät, und der Regen hörte auf. Niemand war auf der Straße. Dann kam der Bus. Endlich.
Die Arbeit ist getan. Der Rest ist für morgen. Das Haus steht leer. Ein Licht brennt noch in der Küche.
Nicht alle sind gekommen. Einige waren krank. Und die Kinder? Sie spielten im Garten. Auch der Hund.
Mit der Zeit wird es besser. In der Regel dauert es ein Jahr. Von den Kosten ist hier nicht die Rede.
Il était tard et la pluie avait cessé. Personne dans la rue. Puis le bus est arrivé. Enfin.
Le travail est fini. La suite est pour demain. Les enfants jouent dans le jardin. Une lampe brûle.
Dans la plupart des cas, il faut un an. Et pour les autres ? On ne sait pas. Que faire ? Attendre.
Era tarde y la lluvia había parado. No había nadie en la calle. Luego llegó el autobús. Por fin.
El trabajo está hecho. Lo demás es para mañana. Los niños juegan en el jardín de la casa de al lado.
En la mayoría de los casos hace falta un año. Y de los otros no se sabe nada. Que esperen. Una pena.
La puerta de la casa se cerró. De la torre no queda nada. A las seis se fue el sol. Es la ley de la vida.
""".strip().splitlines()
