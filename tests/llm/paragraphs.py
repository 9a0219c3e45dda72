"""The same short story in multiple scripts, written for the tests."""

# Language code -> (script, Unicode block used to sample gibberish in that script, text).
PARAGRAPHS = {
    "zh": (
        "Han",
        range(0x4E00, 0xA000),
        """第一批渔船回来的时候，港口还很安静，只有几只海鸥跟在后面。一位在这里卖了三十年咖啡的
老太太打开了她的小摊，擦了擦柜台，又抬头看了看天空。她想，中午之前大概会下雨，所以渔民们
一定想尽快把货卸完，在道路变得泥泞以前赶回家去。""",
    ),
    "ja": (
        "Kana",
        range(0x3041, 0x3100),
        """最初の船が戻ってきたとき、港はまだ静かで、数羽のかもめがあとを追っているだけだった。
そこで三十年もコーヒーを売ってきたおばあさんは、店を開けて台をふき、空を見上げた。昼までには
雨になるだろうから、漁師たちは急いで荷を下ろし、道がぬかるむ前に家へ帰りたがるはずだと思った。""",
    ),
    "ko": (
        "Hangul",
        range(0xAC00, 0xD7A4),
        """첫 배들이 들어왔을 때 항구는 조용했고 갈매기 몇 마리만 그 뒤를 따랐다. 그곳에서 삼십 년
동안 커피를 팔아 온 할머니는 가게 문을 열고 탁자를 닦은 다음 하늘을 바라보았다. 점심 무렵에는 비가
올 테니 어부들은 서둘러 짐을 내리고 길이 진흙탕이 되기 전에 집에 가고 싶어 할 것이라고 생각했다.""",
    ),
    "ar": (
        "Arabic",
        range(0x0600, 0x0700),
        """كان الميناء هادئا عندما وصلت القوارب الأولى، ولم يتبعها سوى عدد قليل من طيور النورس.
فتحت امرأة عجوز كانت تبيع القهوة هناك منذ ثلاثين عاما كشكها، ومسحت الطاولة ثم نظرت إلى السماء.
وقالت في نفسها إن المطر سيهطل قبل الظهر، ولذلك سيرغب الصيادون في تفريغ حمولتهم بسرعة والعودة إلى
بيوتهم قبل أن تتحول الطرق إلى وحل.""",
    ),
    "he": (
        "Hebrew",
        range(0x0590, 0x0600),
        """הנמל היה שקט כשהסירות הראשונות נכנסו, ורק כמה שחפים עפו אחריהן. אישה זקנה שמכרה שם קפה
במשך שלושים שנה פתחה את הדוכן שלה, ניגבה את הדלפק והביטה בשמיים. עד הצהריים ירד גשם, חשבה לעצמה,
ולכן הדייגים ירצו לפרוק את הסחורה מהר ולחזור הביתה לפני שהדרכים יהפכו לבוץ.""",
    ),
    "el": (
        "Greek",
        range(0x0370, 0x0400),
        """Το λιμάνι ήταν ήσυχο όταν μπήκαν οι πρώτες βάρκες, και λίγοι γλάροι τις ακολουθούσαν.
Μια ηλικιωμένη γυναίκα που πουλούσε εκεί καφέ για τριάντα χρόνια άνοιξε το μαγαζί της, σκούπισε τον
πάγκο και κοίταξε τον ουρανό. Θα βρέξει ως το μεσημέρι, σκέφτηκε, οπότε οι ψαράδες θα θέλουν να
ξεφορτώσουν γρήγορα και να γυρίσουν σπίτι πριν γεμίσουν λάσπη οι δρόμοι.""",
    ),
    "hy": (
        "Armenian",
        range(0x0530, 0x0590),
        """Նավահանգիստը հանգիստ էր, երբ եկան առաջին նավակները, և միայն մի քանի ճայ էր հետևում նրանց։
Մի տարեց կին, որը երեսուն տարի այնտեղ սուրճ էր վաճառում, բացեց իր կրպակը, մաքրեց սեղանը և նայեց
երկնքին։ Նա մտածեց, որ մինչև կեսօր անձրև կգա, ուստի ձկնորսները կուզենան արագ բեռնաթափել և տուն
վերադառնալ, քանի դեռ ճանապարհները ցեխ չեն դարձել։""",
    ),
    "hi": (
        "Devanagari",
        range(0x0900, 0x0980),
        """जब पहली नावें लौटीं तो बंदरगाह शांत था और उनके पीछे केवल कुछ पक्षी उड़ रहे थे। तीस साल से
वहाँ कॉफ़ी बेचने वाली एक बूढ़ी महिला ने अपनी दुकान खोली, मेज़ साफ़ की और आसमान की ओर देखा। उसने
सोचा कि दोपहर तक बारिश हो जाएगी, इसलिए मछुआरे जल्दी से सामान उतारकर सड़कों पर कीचड़ होने से पहले
अपने घर पहुँचना चाहेंगे।""",
    ),
    "bn": (
        "Bengali",
        range(0x0980, 0x0A00),
        """প্রথম নৌকাগুলো যখন ফিরে এল তখন বন্দর শান্ত ছিল, আর কেবল কয়েকটি পাখি তাদের পিছনে উড়ছিল।
ত্রিশ বছর ধরে সেখানে কফি বিক্রি করা এক বৃদ্ধা তাঁর দোকান খুললেন, টেবিল মুছলেন এবং আকাশের দিকে
তাকালেন। তিনি ভাবলেন দুপুরের আগেই বৃষ্টি হবে, তাই জেলেরা তাড়াতাড়ি মাল নামিয়ে রাস্তায় কাদা
হওয়ার আগে বাড়ি ফিরতে চাইবে।""",
    ),
    "ta": (
        "Tamil",
        range(0x0B80, 0x0C00),
        """முதல் படகுகள் வந்தபோது துறைமுகம் அமைதியாக இருந்தது, சில பறவைகள் மட்டுமே அவற்றைப்
பின்தொடர்ந்தன. முப்பது ஆண்டுகளாக அங்கே காபி விற்று வந்த ஒரு மூதாட்டி தன் கடையைத் திறந்து,
மேசையைத் துடைத்து, வானத்தைப் பார்த்தாள். மதியத்திற்குள் மழை வரும், அதனால் மீனவர்கள் விரைவாகச்
சரக்கை இறக்கிவிட்டு வீடு திரும்ப விரும்புவார்கள் என்று அவள் நினைத்தாள்.""",
    ),
    "th": (
        "Thai",
        range(0x0E00, 0x0E80),
        """ท่าเรือยังเงียบสงบเมื่อเรือลำแรกกลับเข้ามา และมีนกเพียงไม่กี่ตัวบินตามมา
หญิงชราคนหนึ่งซึ่งขายกาแฟอยู่ที่นั่นมาสามสิบปีเปิดร้านของเธอ เช็ดโต๊ะ แล้วมองขึ้นไปบนท้องฟ้า
เธอคิดว่าฝนคงจะตกก่อนเที่ยง ชาวประมงจึงน่าจะอยากขนของลงให้เร็ว
และกลับถึงบ้านก่อนที่ถนนจะกลายเป็นโคลน""",
    ),
}
